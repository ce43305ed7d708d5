"""Exact-size class rebalancing, per time bucket or globally.

Sample sizes are exact, so Spark's Bernoulli ``sample``/``sampleBy`` do not
fit.  Randomness is a seeded 64-bit hash of the row key, so the same seed picks
the same rows whatever the partitioning.

* Without replacement: keep the P rows of a class with the smallest seeded
  hash in each bucket.  A histogram of the hashes leads to the P-th one, and every row is compared with it where it lies.
* With replacement: every row is drawn a Poisson-distributed number of times, a few more in all than
  wanted.  Given their total, such counts are distributed like draws with replacement, and so are the wanted number of draws
  picked from them at random.  No draw is joined to its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.lookups import small_table, with_facts
from riskframe.operators.ordering import mirror_column
from riskframe.functions.scalars import uniform_hash
from riskframe.operators.ranking import flag_smallest, hash_rank

ID = "TransactionID"
LABEL = "isFraud"
DRAW = "draw"
#: The most draws expected of a row, or of one part of a row that is drawn more often.
MOST_RATE = 32

# Seeds the balancing scripts use: down-sampling, up-sampling and selection.
SEED_DOWN = 100
SEED_UP = 123
SEED_SELECT = 99


def bucket_counts(df: DataFrame, bucket: Sequence[str], label: str = LABEL) -> DataFrame:
    """Positives ``_rf_p`` and negatives ``_rf_n`` per bucket, with eligibility 0 < P < N."""
    return df.groupBy(*bucket).agg(
        F.count_if(F.col(label) == 1).alias("_rf_p"),
        F.count_if(F.col(label) == 0).alias("_rf_n"),
    )


def downsample_by_bucket(
    df: DataFrame,
    bucket: str | Sequence[str],
    label: str = LABEL,
    seed: int = SEED_DOWN,
    row_key: Sequence[str] = (ID,),
) -> DataFrame:
    """Per bucket with 0 < P < N: every positive and exactly P negatives without replacement.

    Ineligible buckets vanish, positives included.  ``row_key`` identifies a
    row (add ``draw`` when the input already holds repeated draws).
    """
    keys = [bucket] if isinstance(bucket, str) else list(bucket)
    kept = flag_balanced(df, keys, label, seed, row_key)
    return kept.where(F.col("_rf_keep")).drop("_rf_keep")


def flag_balanced(df: DataFrame, keys: Sequence[str], label: str, seed: int, row_key: Sequence[str], name: str = "_rf_keep") -> DataFrame:
    """Flags the rows that :func:`downsample_by_bucket` keeps."""
    # Positives come first in every bucket: with P of them, the first 2P rows are all positives and P negatives.
    u = F.when(F.col(label) == 1, 0.0).otherwise(0.5 + uniform_hash(seed, *row_key) / 2)
    rows = df.where(F.col(label).isin(0, 1)).withColumn("_rf_u", u)
    counts = bucket_counts(df, keys, label)
    eligible = counts.where((F.col("_rf_p") > 0) & (F.col("_rf_p") < F.col("_rf_n"))).select(*keys, (2 * F.col("_rf_p")).alias("_rf_k"))
    return flag_smallest(rows, keys, ["_rf_u", *row_key], small_table(eligible), "_rf_k", "_rf_u", name).drop("_rf_u")


def _poisson_bounds(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, … draws with ``rate`` expected, as far as double precision tells them from 1."""
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    start = F.struct(F.exp(-rate).alias("last"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        last = state["last"] * rate / k
        return F.struct(last.alias("last"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + last).alias("sums"))

    return F.aggregate(steps, start, add, lambda state: state["sums"])


def draw_with_replacement(
    pool: DataFrame,
    group: Sequence[str],
    totals: DataFrame,
    seed: int,
    row_key: Sequence[str] = (ID,),
) -> DataFrame:
    """Draws rows of ``pool`` uniformly with replacement: ``_rf_d`` per group, or in all without groups.

    ``totals`` has a row per group with ``_rf_d`` and the group's rows in the pool, ``_rf_size``.  The result has the
    pool's columns plus ``draw``, numbered from 1 within each group.
    """
    # So many more draws than wanted are expected that fewer come out less than once in 10^15 samples.
    expected = F.col("_rf_d") + 8 * F.sqrt("_rf_d") + 40
    rate = expected / F.col("_rf_size")
    plan = totals.where((F.col("_rf_d") > 0) & (F.col("_rf_size") > 0)).withColumn("_rf_parts", F.ceil(rate / MOST_RATE).cast("int"))
    plan = small_table(plan.select(*group, "_rf_d", "_rf_parts", _poisson_bounds(rate / F.col("_rf_parts")).alias("_rf_sums")))
    # A row that is drawn very often is drawn in parts.
    if DRAW in pool.columns:
        pool = pool.withColumnRenamed(DRAW, "_rf_prev_draw")
        row_key = ["_rf_prev_draw" if k == DRAW else k for k in row_key]
    rows = with_facts(pool, plan, list(group))
    rows = rows.withColumn("_rf_part", F.explode(F.sequence(F.lit(1), F.col("_rf_parts"))))
    u = uniform_hash(seed, *row_key, "_rf_part")
    times = F.size(F.filter("_rf_sums", lambda bound: bound <= u))
    rows = rows.withColumn("_rf_times", times).where("_rf_times > 0").withColumn("_rf_time", F.explode(F.sequence(F.lit(1), F.col("_rf_times"))))
    rows = rows.withColumn("_rf_u", uniform_hash(seed + 1, *row_key, "_rf_part", "_rf_time"))
    ranked = hash_rank(rows, group, ["_rf_u", *row_key, "_rf_part", "_rf_time"], DRAW)
    return ranked.where(F.col(DRAW) <= F.col("_rf_d")).select(*[c for c in pool.columns if c != "_rf_prev_draw"], F.col(DRAW).cast("long"))


def downsample_global(
    df: DataFrame, fraction: float | None = None, label: str = LABEL, seed: int = SEED_DOWN
) -> DataFrame:
    """Every positive (draw 0) and round(f·N) negatives drawn with replacement (draw 1 …).

    f defaults to P ÷ N when unset or 0.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("_rf_p"), F.count_if(F.col(label) == 0).alias("_rf_n")
    )
    f = F.lit(fraction) if fraction else F.try_divide(F.col("_rf_p").cast("double"), F.col("_rf_n"))
    totals = counts.select(F.bround(F.col("_rf_n") * f).cast("long").alias("_rf_d"), F.col("_rf_n").alias("_rf_size"))
    negatives = draw_with_replacement(df.where(F.col(label) == 0), [], totals, seed)
    positives = df.where(F.col(label) == 1).withColumn(DRAW, F.lit(0).cast("long"))
    return positives.unionByName(negatives)


def downsample_by_segment(
    df: DataFrame, segment: str = "ProductCD", label: str = LABEL, seed: int = SEED_DOWN
) -> DataFrame:
    """Per segment (NULL is one): every positive and P negatives drawn with replacement."""
    totals = bucket_counts(df, [segment], label).withColumnsRenamed({"_rf_p": "_rf_d", "_rf_n": "_rf_size"})
    negatives = draw_with_replacement(df.where(F.col(label) == 0), [segment], totals, seed)
    positives = df.where(F.col(label) == 1).withColumn(DRAW, F.lit(0).cast("long"))
    return positives.unionByName(negatives)


def upsample_by_bucket(
    df: DataFrame,
    bucket: str,
    label: str = LABEL,
    seed: int = SEED_UP,
    percentage: float | None = None,
) -> DataFrame:
    """Keep every row (draw 0) and append positive draws with replacement per eligible bucket.

    Without ``percentage`` a bucket gets N draws; with it, round(P·(1 + pct/100))
    (half to even).
    """
    counts = bucket_counts(df, [bucket], label)
    eligible = (F.col("_rf_p") > 0) & (F.col("_rf_p") < F.col("_rf_n"))
    how_many = (
        F.col("_rf_n")
        if percentage is None
        else F.bround(F.col("_rf_p") * F.lit(1 + percentage / 100.0)).cast("long")
    )
    totals = counts.select(bucket, F.when(eligible, how_many).otherwise(0).alias("_rf_d"), F.col("_rf_p").alias("_rf_size"))
    extra = draw_with_replacement(df.where(F.col(label) == 1), [bucket], totals, seed)
    return df.withColumn(DRAW, F.lit(0).cast("long")).unionByName(extra)


def upsample_global(df: DataFrame, label: str = LABEL, seed: int = SEED_UP) -> DataFrame:
    """Every negative (draw 0) and N positive draws with replacement that replace the positives."""
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("_rf_p"), F.count_if(F.col(label) == 0).alias("_rf_n")
    )
    totals = counts.withColumnsRenamed({"_rf_n": "_rf_d", "_rf_p": "_rf_size"})
    extra = draw_with_replacement(df.where(F.col(label) == 1), [], totals, seed)
    return df.where(F.col(label) == 0).withColumn(DRAW, F.lit(0).cast("long")).unionByName(extra)


def sample_exact(
    df: DataFrame, fraction: float, seed: int = SEED_SELECT, row_key: Sequence[str] = (ID, DRAW)
) -> DataFrame:
    """Exactly round(fraction · rows) rows (half to even), uniformly without replacement."""
    hashed = df.withColumn("_rf_u", uniform_hash(seed, *row_key))
    target = df.agg(F.bround(F.count(F.lit(1)) * F.lit(fraction)).cast("long").alias("_rf_k"))
    flagged = flag_smallest(hashed, [], ["_rf_u", *row_key], target, "_rf_k", "_rf_u")
    return flagged.where(F.col("_rf_keep")).drop("_rf_u", "_rf_keep")


def upsample_then_sample(df: DataFrame, fraction: float, label: str = LABEL, seed: int = SEED_UP) -> DataFrame:
    """Global up-sample, then round(fraction · 2N) of its rows without replacement."""
    return sample_exact(upsample_global(df, label, seed), fraction)


def downsample_all_buckets(
    df: DataFrame,
    buckets: Sequence[str] = ("day", "hour", "dow", "month"),
    label: str = LABEL,
    seed: int = SEED_DOWN,
) -> DataFrame:
    """Distinct union of the per-bucket balanced samples; each bucket salts the seed."""
    out = df
    for i, b in enumerate(buckets):
        out = flag_balanced(out, [b], label, seed + 1000 * (i + 1), (ID,), f"_rf_keep_{b}")
    kept = [f"_rf_keep_{b}" for b in buckets]
    return out.where(F.greatest(*kept) if len(kept) > 1 else F.col(kept[0])).drop(*kept)


def reverse_amounts(
    positives: DataFrame, amount: str = "TransactionAmt", order_by: str = ID
) -> DataFrame:
    """The i-th row in ``order_by`` order takes the amount of the (k − 1 − i)-th row."""
    return mirror_column(positives, amount, order_by)


def augment_reversed_positives(
    df: DataFrame,
    bucket: str = "day",
    amount: str = "TransactionAmt",
    label: str = LABEL,
    seed: int = SEED_DOWN,
) -> DataFrame:
    """Add copies of positives with mirrored amounts (ids kept), drop whole-row repeats,
    then balance each bucket.  ``is_copy`` marks surviving copies."""
    positives = df.where(F.col(label) == 1)
    copies = reverse_amounts(positives, amount).drop(f"original_{amount}")
    originals = df.withColumn("is_copy", F.lit(False))
    copies = copies.withColumn("is_copy", F.lit(True))
    # A copy whose mirrored amount equals its own is the same row as its original.
    same = copies.join(
        positives.select(ID, F.col(amount).alias("_rf_own")), ID
    ).where(~F.col(amount).eqNullSafe(F.col("_rf_own"))).drop("_rf_own")
    pooled = originals.unionByName(same)
    return downsample_by_bucket(pooled, bucket, label, seed, row_key=(ID, "is_copy"))
