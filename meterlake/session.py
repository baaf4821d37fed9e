"""Session helpers.

Jobs never create a session on their own; callers pass one in.  These helpers
build a session suitable for local runs and tests, and resolve the shared
checkpoint folder that cluster jobs use to cut lineage.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "meterlake", master: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    UTC session time zone (log and arrival times are instants), adaptive query
    execution with skew-join splitting, and Arrow for pandas exchange.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession, scratch: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a folder every executor can reach; it is
    read from the session and never overridden.  Only when it is unset (local
    runs, tests) is a fresh folder under ``scratch`` (or the system temp dir)
    created and registered.  A cluster session without the setting is an
    error: a folder on one machine is not reachable from the executors.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster (for example on HDFS or S3)")
    d = tempfile.mkdtemp(prefix="meterlake-ckpt-", dir=scratch)
    spark.conf.set(CHECKPOINT_CONF, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back from there.

    For inputs a job reads several times: unlike a cache it holds no executor
    memory after the job, and a lost executor costs a re-read, not a recompute.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    For steps that sort or group every row.  Left to itself, adaptive execution merges partitions by their
    compressed size, which can take many times as much memory to sort; it leaves a number asked for alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
