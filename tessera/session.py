"""Session helpers: tuning knobs and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows a single ordering bucket should hold.  Global orders (positions,
# running sums, lags) are split into range buckets of about this size so that
# no single task sorts the whole table.
ROWS_PER_BUCKET_CONF = "spark.tessera.order.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000

# Largest group whose exact percentiles may be computed in one aggregation
# buffer; larger groups use order-statistic selection.
PERCENTILE_GROUP_CONF = "spark.tessera.percentile.maxGroupRows"
DEFAULT_PERCENTILE_GROUP_ROWS = 1_000_000


def percentile_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PERCENTILE_GROUP_CONF, str(DEFAULT_PERCENTILE_GROUP_ROWS)))


def rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  A local-mode session
    without one gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder is not visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.replace("file:", "", 1) if path.startswith("file:") else path


def saved_path(spark: SparkSession, *parts: str) -> str:
    """Stable location under the shared folder, for what later sessions look up by name."""
    return os.path.join(shared_dir(spark), "tessera", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A location unique to this call, so that no later run replaces tables still being read."""
    return os.path.join(shared_dir(spark), "tessera", "runs", uuid.uuid4().hex, *parts)


def materialize(df, name: str):
    """Write an intermediate table to the shared folder and read it back.

    Later passes (counts, quantiles, windows) then read the written columns
    instead of recomputing the plan, and the lineage is cut, so a lost
    executor does not force the upstream work to be redone.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
