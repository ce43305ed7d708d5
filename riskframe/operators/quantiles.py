"""Exact quantiles without gathering a column into one task.

``percentile`` keeps every value of a group in one buffer, and
``percentile_approx`` is not exact.  Here running counts of the distinct values
give the few order statistics that a quantile needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_sum
from riskframe.session import reliable_checkpoint


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles of the non-NULL values with linear interpolation at position p·(n − 1)."""
    values = df.select(F.col(column).cast("double").alias("_rf_v")).where(
        F.col("_rf_v").isNotNull() & ~F.isnan("_rf_v")
    )
    counts = values.groupBy("_rf_v").agg(F.count(F.lit(1)).alias("_rf_n"))
    upto = reliable_checkpoint(running_sum(counts, [], ["_rf_v"], ["_rf_n"], prefix="upto"))
    n = upto.agg(F.max("upto_rf_n")).first()[0]
    if not n:
        return [None for _ in probs]
    wanted = sorted({place for p in probs for place in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    # The first value that reaches beyond a 0-based place stands there.
    found = upto.agg(*[F.min(F.when(F.col("upto_rf_n") > place, F.col("_rf_v"))) for place in wanted]).first()
    picked = dict(zip(wanted, found))
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = picked[lo], picked[hi]
        out.append(a + (b - a) * (pos - lo))
    return out
