"""Session helpers: building a session, finding the shared scratch folder, loading tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "larkspur", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are read and bucketed in UTC, adaptive execution re-plans joins
    and splits skewed partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Holds a session setting for the jobs that run inside, then restores the former one."""
    former = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if former is None else spark.conf.set(key, former)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets Spark delete the shuffle files of each query inside at its end, not when the driver collects garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and exports below it,
    so it must be storage every executor can reach (HDFS, S3, a shared mount).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            # getCheckpointDir appends a per-application folder; keep the parent
            root = os.path.dirname(jdir.get().rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared scratch root."""
    return f"{checkpoint_root(spark)}/larkspur/{job}/{uuid.uuid4().hex}"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before a plan is evaluated twice (e.g. position numbering) so that
    both evaluations see the same rows even after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as stored, with the schema it had.

    Without the schema, Spark cannot read back an empty table, and it guesses
    the types of folder names, so that the text ``007`` becomes a number.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def _bucketed_table(spark: SparkSession, path: str, schema: str, column: str, buckets: int) -> Iterator[str]:
    """A name for the Parquet table at ``path`` while it is written or opened: Spark keeps buckets for named tables only."""
    name = f"larkspur_{uuid.uuid4().hex}"
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION :path", args={"path": path})
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")  # the name only; the files stay


def read_buckets(spark: SparkSession, path: str, schema: str, column: str, buckets: int) -> DataFrame:
    """The table that ``write_buckets`` wrote to ``path``. Joining or grouping it by ``column`` does not shuffle it."""
    with _bucketed_table(spark, path, schema, column, buckets) as name:
        return spark.table(name)


def write_buckets(df: DataFrame, path: str, schema: str, column: str, buckets: int) -> DataFrame:
    """Write ``df`` as Parquet in ``buckets`` by hash of ``column``, and return it as stored."""
    with _bucketed_table(df.sparkSession, path, schema, column, buckets) as name:
        df.write.insertInto(name)
    return read_buckets(df.sparkSession, path, schema, column, buckets)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
