"""Audit of how text filters overlap: what each one removes in every order they could run in.

Every document is reduced to a mask with a bit per filter that it fails.  Masks are counted per part of
the corpus, and a recursive query then runs the orders on these counts: it extends each
order by every filter not yet in it, and carries the bits of the filters already applied, which tell for
every mask whether its documents are still there.  The texts are read once, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import reliable_checkpoint

#: One row per order, step and mask.  ``applied`` holds the filters before this step, ``filter`` this one.
ORDERS = """
WITH RECURSIVE steps (filter_order, step, applied, filter, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT concat(filter_order, letter), step + 1, applied | filter, shiftleft(1, place), mask
    FROM steps LATERAL VIEW posexplode(split({letters}, '')) AS place, letter
    WHERE ((applied | filter) & shiftleft(1, place)) = 0
)
SELECT * FROM steps WHERE step > 0
"""

#: Documents counted at each step, from ``mask``, ``applied`` and ``filter``.
OUTCOMES = {
    "kept": ("(mask & (applied | filter)) = 0", "n"),
    "removed": ("(mask & applied) = 0 AND (mask & filter) != 0", "n"),
    "redundant": ("(mask & applied) != 0 AND (mask & filter) != 0", "n"),
    "unique_fails": ("mask = filter", "n"),
    "good_lost": ("(mask & applied) = 0 AND (mask & filter) != 0", "good"),
    "toxic_lost": ("(mask & applied) = 0 AND (mask & filter) != 0", "toxic"),
}


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions: few words (A), repeated words (B), many capitals (C), symbols (D)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_masks(documents: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str) -> DataFrame:
    """Counts documents per ``part`` (language) and ``mask``: ``n``, and those labelled ``good`` and ``toxic``.

    ``filters`` gives each filter's letter and failure condition on ``text``.  ``repeats`` is the letter of one
    more filter: a text fails it if a document with a smaller ``doc_id`` has the same one.
    """
    bits = {letter: 1 << k for k, letter in enumerate([*filters, repeats])}
    text = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = sum((F.when(fails, bits[letter]).otherwise(0) for letter, fails in filters.items()), F.lit(0))
    rows = text.select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed.alias("mask"))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = reliable_checkpoint(rows.join(marks, "doc_id", "left"))
    # A row without an id has no smaller one, nor is it smaller than another.
    earlier = F.rank().over(Window.partitionBy("digest", F.col("doc_id").isNull()).orderBy("doc_id"))
    firsts = rows.withColumn("earlier", earlier).where("earlier = 1")
    count = [F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    first, every = firsts.groupBy("part", "mask").agg(*count), rows.groupBy("part", "mask").agg(*count)
    later = every.unionByName(first.select("part", "mask", *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
    cells = first.unionByName(later.withColumn("mask", F.col("mask").bitwiseOR(bits[repeats])))
    return cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What every filter does at its place in every order, from the counts of ``document_masks``.

    ``letters`` names the filters in the order of their bits.  Returns a row per ``part``, ``filter_order`` and
    ``step`` (from 1), zeros included: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail, but were gone already), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, what the filter removes in all orders together.
    """
    cells = reliable_checkpoint(cells)
    steps = cells.sparkSession.sql(ORDERS, masks=cells.select("mask").distinct(), letters=letters)
    counts = [F.sum(F.when(F.expr(when), F.col(what)).otherwise(0)).alias(name) for name, (when, what) in OUTCOMES.items()]
    steps = steps.join(cells, "mask").groupBy("part", F.col("filter_order").alias("begun"), "step").agg(*counts)
    # A beginning of k filters is shared by all orders that continue it.
    orders = steps.where(F.col("step") == len(letters)).select("part", F.col("begun").alias("filter_order"))
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    orders = orders.withColumn("begun", F.expr("left(filter_order, step)"))
    letter = F.expr("substring(filter_order, step, 1)")
    shapley = F.sum("removed").over(Window.partitionBy("part", letter))
    return orders.join(steps, ["part", "begun", "step"]).withColumn("shapley", shapley).select(
        "part", "filter_order", "step", *OUTCOMES, "shapley"
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How five text filters overlap in each language, in all 120 orders.

    The filters: under 100 words (A), under 80% distinct words (B), over 10% capitals (C), symbols (D), and texts
    that an earlier document has too (E).
    """
    documents, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(document_masks(documents, labels, text_filters(F.col("text")), "E"), "ABCDE")
