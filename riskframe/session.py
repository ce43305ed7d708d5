"""Session-level helpers: the shared checkpoint folder and job output locations.

Long plans (ranks, running sums, model loops) cut their lineage with tables
saved in the shared checkpoint folder, so that a lost executor recomputes
only from the last saved stage.  The folder comes from the session (``spark.checkpoint.dir``); a
private folder is created only for a local session that has none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "riskframe.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the conf if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="riskframe-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The lineage is cut as with ``DataFrame.checkpoint``, but later stages read
    a compressed columnar table: a stage that needs a few columns of a wide
    saved table reads only those, and the scan reports its real size to the
    planner.  Values that depend on the physical layout (row ids, slice
    numbers) are stored as data, so they survive the round trip.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables and files.

    Uses ``riskframe.output.dir`` when set, else a folder beside the
    checkpoints, so written output always lands on shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-outputs"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
