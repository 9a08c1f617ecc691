"""Idempotent sinks for streaming results.

``KeyedStore`` keeps one current row per key.  Each micro-batch writes the
rows whose values changed into its own folder ``batch=<id>``.  Every attempt
has a folder of its own in there, and only a complete one (``_SUCCESS``
present) is ever read.  A batch that is replayed after a complete attempt
writes nothing; nothing is ever deleted.  Reading the store takes the row of the latest batch per
key.  Writes are append-only, so the cost of a batch follows its changes,
not the size of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def write_batch_once(batch: DataFrame, path: str) -> None:
    """Write a micro-batch's rows below ``path`` unless an earlier attempt was complete.

    An attempt that was cut short may have left some of its files, so each
    attempt writes to a folder of its own.
    """
    if not complete_folders(batch.sparkSession, f"{path}/attempt=*"):
        batch.write.parquet(f"{path}/attempt=a{uuid.uuid4().hex}")


def read_committed(spark: SparkSession, path: str, number: str, after: int = -1) -> DataFrame | None:
    """The complete attempts below ``path/<number>=<n>`` for every n above ``after``, or None."""
    folders = complete_folders(spark, f"{path}/{number}=*/attempt=*")
    wanted = [f for f in folders if int(f.rsplit("/", 2)[1].split("=")[1]) > after]
    return spark.read.option("basePath", path).parquet(*wanted).drop("attempt") if wanted else None


class KeyedStore:
    """A table of absolute values by key, upserted once per micro-batch."""

    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store ``batch`` as the newest values of its keys; empty batches write nothing.

        The batch is persisted for the emptiness test and the write, so the
        micro-batch (and any state update behind it) is computed once.
        """
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch_once(batch, f"{self.path}/batch={batch_id}")
        finally:
            batch.unpersist()

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None):
        """A ``foreachBatch`` function that upserts each batch (after an optional transform)."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.upsert(transform(batch) if transform else batch, batch_id)

        return write

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def _latest_snapshot(self, spark: SparkSession) -> int:
        folders = complete_folders(spark, f"{self.snapshot_root}/upto=*/attempt=*")
        return max((int(f.rsplit("/", 2)[1].split("=")[1]) for f in folders), default=-1)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Current contents: the latest stored row of every key (None before the first write).

        Starts from the newest snapshot, if any, and reads only the batch
        folders written after it.
        """
        snap = self._latest_snapshot(spark)
        rows = read_committed(spark, self.path, "batch", snap)
        if snap >= 0:
            saved = read_committed(spark, self.snapshot_root, "upto", snap - 1).withColumnRenamed("upto", "batch")
            rows = saved if rows is None else saved.unionByName(rows)
        if rows is None:
            return None
        latest = Window.partitionBy(*self.key).orderBy(F.col("batch").desc())
        return rows.withColumn("__rn", F.row_number().over(latest)).where("__rn = 1").drop("__rn", "batch")

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current contents as a snapshot; later reads skip the batches it covers.

        Returns the last batch number the snapshot covers.  Older folders are
        left in place (nothing is deleted); a snapshot already written is kept.
        """
        snap = self._latest_snapshot(spark)
        batches = read_committed(spark, self.path, "batch", snap)
        if batches is None:
            return snap if snap >= 0 else None
        upto = batches.agg(F.max("batch")).first()[0]
        write_batch_once(self.read(spark), f"{self.snapshot_root}/upto={upto}")
        return upto


class JdbcKeyedStore:
    """A database table of absolute values by key, upserted once per micro-batch.

    Each non-empty batch is written to a staging table (parallel JDBC
    inserts) and merged into the target with one ``MERGE`` statement, so the
    database applies the upsert; a replayed batch writes the same absolute
    values again and leaves the table unchanged.  Key columns are created as
    ``VARCHAR`` so they can be compared; the target table is created on
    first use.
    """

    def __init__(self, url: str, table: str, key: list[str], properties: dict | None = None,
                 key_type: str = "VARCHAR(1024)"):
        self.url = url
        self.table = table
        self.key = list(key)
        self.properties = dict(properties or {})
        self.key_type = key_type

    def _connection(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        types = ", ".join(f"{k} {self.key_type}" for k in self.key)
        df.write.mode(mode).option("createTableColumnTypes", types).jdbc(self.url, table, properties=self.properties)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            staging = f"{self.table}_batch_{batch_id}"
            self._write(batch.limit(0), self.table, "append")  # creates the target on first use
            self._write(batch, staging, "overwrite")
            # Spark's JDBC writer creates quoted column names, so quote them here too
            q = {c: '"' + c.replace('"', '""') + '"' for c in batch.columns}
            values = [c for c in batch.columns if c not in self.key]
            on = " AND ".join(f"t.{q[k]} = s.{q[k]}" for k in self.key)
            update = ", ".join(f"{q[c]} = s.{q[c]}" for c in values)
            merge = (
                f"MERGE INTO {self.table} t USING {staging} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {update} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(q.values())}) "
                f"VALUES ({', '.join('s.' + v for v in q.values())})"
            )
            conn = self._connection(spark)
            try:
                stmt = conn.createStatement()
                stmt.executeUpdate(merge)
                stmt.executeUpdate(f"DROP TABLE {staging}")  # the staging table is this batch's own
                stmt.close()
            finally:
                conn.close()
        finally:
            batch.unpersist()

    def writer(self):
        return self.upsert

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
