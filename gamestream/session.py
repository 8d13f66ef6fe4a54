"""Spark session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state on the executors' disks; a batch saves only what it changed.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Game tracking collects short lists for many ids; sorting them instead is slower.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gamestream", conf: dict | None = None) -> SparkSession:
    """Create or return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one given to
    ``SparkContext.setCheckpointDir``).  Jobs that write tables or keep stream
    checkpoints place them below it, never on a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/gamestream/{job}/{uuid.uuid4().hex}"


def keep_partitioned(df: DataFrame, column: str) -> DataFrame:
    """``df`` stored on the executors by ``column``, so that joins on it in every round of a job leave these rows in place.

    The caller unpersists it after the last round.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column).persist()


class RoundTables:
    """Numbered tables of an iterative job, written below the shared folder and read back.

    Reading a written table starts a fresh plan with statistics taken from the
    files, which keeps every round of an iteration as cheap to plan as the first.
    With ``keep`` set, only the last so many of its tables stay; older ones are deleted.
    """

    def __init__(self, spark: SparkSession, job: str, keep: int | None = None):
        self.spark = spark
        self.base = run_dir(spark, job)
        self.count = 0
        self.keep = keep

    def path(self, number: int) -> str:
        return f"{self.base}/round-{number:05d}"

    def write(self, df: DataFrame) -> DataFrame:
        path = self.path(self.count)
        df.write.parquet(path)
        self.count += 1
        if self.keep is not None and self.count > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(self.count - self.keep - 1))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(path)
