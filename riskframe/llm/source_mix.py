"""Mixing sources to target weights by dependent rounding of copy numbers.

A source that should give 1.4 times its words gives every document once, and some twice.  Which ones
is settled by pairing: a document and those after it exchange words at random until the copy number
of one side is whole.  Every document keeps its expected number of copies and the sum of words
never changes, so a source misses its target by half of one, mostly small, document.

Small groups of documents are settled independently, and what each leaves open meets in the next
level of a reduction tree.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents settled in one step of the tree, on average.
GROUP = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words.

    The sources in code point order, null last, take the ``weights`` in turn.  A target stops at
    ``most`` times the source's size; what lies above is shared among the others by weight.  With
    sources ordered by size per weight, the full ones come first, and the first source that can
    hold its share of the remaining words fixes the words per weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    fullness = F.col("source_size") / F.col("weight")
    earlier = Window.orderBy("fullness", "turn").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    shares = (
        sources.select("*", turn.alias("turn"), weight.alias("weight"))
        .withColumn("fullness", fullness)
        .withColumn("level", level)
        .withColumn("level", F.min_by(F.when(most * F.col("fullness") >= F.col("level"), F.col("level")), F.when(
            most * F.col("fullness") >= F.col("level"), F.struct("fullness", "turn"))).over(everywhere))
    )
    return shares.select(
        "source", "turn", "source_size", "documents",
        F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target"),
    )


def _settle(members: Column, seed: int) -> Column:
    """Settles documents (size, id, fraction) from the largest on, each paired with all that follow.

    Words move between the document and the rest until one side is whole.  What the rest gives or
    takes changes all its fractions by one linear rule, ``scale * x + lift``, so a step
    updates a few sums.  Yields the settled ids with 0 or 1 further copies, and at most one open document.
    """
    done_type = "array<struct<id:bigint,extra:int>>"
    open_type = "array<struct<size:bigint,id:bigint,x:double>>"

    def total(value) -> Column:
        return F.aggregate(members, F.lit(0.0), lambda sum_, item: sum_ + value(item))

    def step(state: Column, item: Column) -> Column:
        x = state["scale"] * item["x"] + state["lift"]
        size = state["size"] - item["size"]
        raw = state["raw"] - item["size"] * item["x"]
        filled = F.greatest(F.lit(0.0), F.least(size, state["scale"] * raw + state["lift"] * size))
        return F.aggregate(
            F.array(F.struct(x.alias("x"), size.alias("size"), raw.alias("raw"), filled.alias("filled"))),
            state, lambda before, now: _transfer(before, item, now, seed, done_type, open_type),
        )

    start = F.struct(
        F.lit(1.0).alias("scale"), F.lit(0.0).alias("lift"), total(lambda m: m["size"]).alias("size"),
        total(lambda m: m["size"] * m["x"]).alias("raw"),
        F.array().cast(done_type).alias("done"), F.array().cast(open_type).alias("open"),
    )
    return F.aggregate(members, start, step)


def _transfer(state: Column, item: Column, now: Column, seed: int, done_type: str, open_type: str) -> Column:
    x, filled, room = now["x"], now["filled"], now["size"] - now["filled"]
    up, down = (1 - x) * item["size"], x * item["size"]
    gain, loss = F.least(up, filled), F.least(down, room)
    draw = F.pmod(F.xxhash64(item["id"], F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    grows = draw * (gain + loss) < loss

    def result(scale: Column, lift: Column, extra: int | None, left: Column | None = None) -> Column:
        done = [F.struct(item["id"].alias("id"), F.lit(extra).alias("extra"))] if extra is not None else []
        still = [F.struct(item["size"].alias("size"), item["id"].alias("id"), left.alias("x"))] if left is not None else []
        return F.struct(
            scale.alias("scale"), lift.alias("lift"), now["size"].alias("size"), now["raw"].alias("raw"),
            F.concat(state["done"], F.array(*done).cast(done_type)).alias("done"),
            F.concat(state["open"], F.array(*still).cast(open_type)).alias("open"),
        )

    none, one = F.lit(0.0), F.lit(1.0)
    less, more = 1 - up / filled, down / room
    return (
        F.when(x <= 0, result(state["scale"], state["lift"], 0))
        .when(x >= 1, result(state["scale"], state["lift"], 1))
        .when(now["size"] <= 0, result(none, none, None, x))
        .when(grows & (up < filled), result(state["scale"] * less, state["lift"] * less, 1))
        .when(grows, result(none, none, None, x + filled / item["size"]))
        .when(down < room, result(state["scale"] * (1 - more), state["lift"] * (1 - more) + more, 0))
        .otherwise(result(none, one, None, x - room / item["size"]))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How often to take each document so that the sources keep to ``weights``, counted in words.

    Returns ``doc_id``, ``size`` (words of the text between ASCII white space), ``source_size``,
    ``target`` (the source's words) and ``copies`` (0 to ``most``) for every row.  The same input and ``seed``
    give the same copies, however the rows are dealt.  Null sources are one source.
    Texts that are null or blank have no words and get the whole part of their source's copy number.
    Rows that share an id and source are one document.  Rows without an id are left out.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), words.alias("size"))
    rows = reliable_checkpoint(rows.where("id IS NOT NULL"))
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0)
    shares = reliable_checkpoint(
        source_targets(rows, weights, most)
        .withColumn("share", share)
        .withColumn("whole", F.floor("share").cast("int"))
        .withColumn("buckets", F.ceil(F.col("documents") / GROUP))
        .withColumnRenamed("source", "of")
    )
    sized = rows.join(shares, rows["source"].eqNullSafe(shares["of"])).drop("source", "of")
    extras = _round_copies(sized, shares.agg(F.max("buckets")).first()[0] or 0, seed)
    return sized.join(extras, ["turn", "id"], "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"),
    )


def _round_copies(sized: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Whether a document gets one copy more than the whole part of its share: ``turn``, ``id``, ``extra``."""
    fraction = F.col("share") - F.col("whole")
    open_ = (
        sized.where((F.col("size") > 0) & (fraction > 0))
        .groupBy("turn", "id", "buckets", fraction.alias("x")).agg(F.sum("size").alias("size"))
        .select("turn", F.pmod(F.xxhash64("id", F.lit(seed)), "buckets").alias("bucket"), "size", "id", "x")
    )
    settled = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("size", "id", "x")), asc=False)
        level = open_.groupBy("turn", "bucket").agg(members.alias("members"))
        level = reliable_checkpoint(level.select("turn", "bucket", _settle(F.col("members"), seed + len(settled)).alias("to")))
        settled.append(level.select("turn", F.inline("to.done")))
        open_ = level.select("turn", F.expr(f"bucket div {GROUP}").alias("bucket"), F.inline("to.open"))
        if buckets <= 1:
            break
        buckets = -(-buckets // GROUP)
    extras = open_.select("turn", "id", F.round("x").cast("int").alias("extra"))
    for part in settled:
        extras = extras.union(part)
    return extras


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, against its source's target."""
    mixed = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
