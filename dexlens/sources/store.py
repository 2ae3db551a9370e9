"""Stored tables as Parquet folders under one root.

Parquet has no transactions, so every write is made idempotent by giving it a
partition of its own and overwriting just that partition on replay
(``partitionOverwriteMode=dynamic``):

* ``write_batch`` writes one micro-batch (or one run) of an append-only table
  under ``batch=<id>``.  Readers that must not see their own output, such as
  an insert-if-absent that is being replayed, read ``before(batch)``.
* ``write_version`` writes a whole new version of a small mutable table (the
  pool dimension) under ``version=<n>``; readers take the newest.
* ``write_snapshot`` replaces one snapshot of a mart, keyed by build time.

The root must be a folder every executor can reach (the cluster's checkpoint
folder or a table location); nothing here deletes a path.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from dexlens.session import fresh_folder, make_folder

BATCH = "batch"
DAY = "day"
# Fact tables keyed by chain time are also partitioned by the UTC day of
# ``created_at``, so jobs that read a time window prune to its days.
DAY_PARTITIONED = {"messages", "decoded_events", "exchange_event", "sync_event", "tape_swaps", "tape_syncs"}
VERSION = "version"
SNAPSHOT = "snapshot_us"
# So many ids may be sent to every task: about 100 bytes each.
FEW_IDS = 500_000


def chain_day(created_at: str = "created_at") -> Column:
    """The UTC day that a row is stored under; null without a time that has one."""
    in_range = f"{created_at} BETWEEN -62135596800 AND 253402300799"
    return F.expr(f"CASE WHEN {in_range} THEN to_date(timestamp_seconds({created_at})) END")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        """Whether the table has been written (asked of the table's file system)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _scan(self, name: str, schema: StructType, part: str) -> DataFrame | None:
        if not self.exists(name):
            return None
        full = StructType(list(schema.fields) + self._part_fields(name, part))
        try:
            return self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return None

    def read(self, name: str, schema: StructType, part: str = BATCH) -> DataFrame:
        """All rows of a table, without its partition column; empty if never written."""
        df = self._scan(name, schema, part)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def read_partitioned(self, name: str, schema: StructType, part: str = BATCH) -> DataFrame:
        """All rows with the partition column; empty if never written."""
        df = self._scan(name, schema, part)
        if df is None:
            return self.spark.createDataFrame([], StructType(list(schema.fields) + self._part_fields(name, part)))
        return df

    def read_stream(self, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
        """The rows as they are stored, those of a rewritten partition again."""
        reader = self.spark.readStream.schema(StructType(list(schema.fields) + self._part_fields(name, BATCH)))
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.option("ignoreMissingFiles", "true").parquet(make_folder(self.spark, self.path(name))).select(*schema.fieldNames())

    @staticmethod
    def _part_fields(name: str, part: str) -> list:
        fields = [_long_field(part)]
        if part == BATCH and name in DAY_PARTITIONED:
            fields.append(StructField(DAY, DateType(), True))
        return fields

    def read_window(self, name: str, schema: StructType, after: int | None, until: int | None) -> DataFrame:
        """Rows with ``after < created_at <= until`` (either bound optional), reading only
        the day partitions the window touches."""
        df = self.read_partitioned(name, schema)
        if after is not None:
            df = df.where((F.col(DAY) >= F.to_date(F.timestamp_seconds(F.lit(after)))) & (F.col("created_at") > after))
        if until is not None:
            df = df.where((F.col(DAY) <= F.to_date(F.timestamp_seconds(F.lit(until)))) & (F.col("created_at") <= until))
        return df.select(*schema.fieldNames())

    def has_rows_outside(self, name: str, schema: StructType, until: int) -> bool:
        """Whether any stored row was created after ``until`` or has no creation time."""
        day = F.col(DAY).isNull() | (F.col(DAY) >= F.to_date(F.timestamp_seconds(F.lit(until))))
        late = F.col("created_at").isNull() | (F.col("created_at") > until)
        return not self.read_partitioned(name, schema).where(day & late).isEmpty()

    def before(self, name: str, schema: StructType, batch: int) -> DataFrame:
        """Rows written by batches older than ``batch`` (partition-pruned)."""
        return self.read_partitioned(name, schema).where(F.col(BATCH) < batch).select(*schema.fieldNames())

    def matching(self, name: str, schema: StructType, wanted: DataFrame, batch: int | None = None) -> DataFrame:
        """Stored rows whose ``id`` is among those of ``wanted``; with ``batch``, only of older batches.

        The wanted ids go to the stored rows if there are few, as in a micro-batch, so that the table isn't
        shuffled.  Where ``wanted`` has ``created_at`` and the table is stored by day, it must be the stored rows'
        own, and only its days are read.  ``wanted`` is read several times.
        """
        if not self.exists(name):
            return self.read(name, schema)
        rows = self.read_partitioned(name, schema)
        if batch is not None:
            rows = rows.where(F.col(BATCH) < batch)
        if name in DAY_PARTITIONED and "created_at" in wanted.columns:
            rows = rows.where(on_days(wanted))
        return rows.select(*schema.fieldNames()).join(few(wanted.select("id")), "id", "left_semi")

    def newest_before(self, name: str, schema: StructType, batch: int) -> DataFrame:
        """Rows of the newest batch older than ``batch`` (a table that is replaced per batch)."""
        newest = max((b for b in self.written(name, BATCH) if b < batch), default=None)
        return self.read_partitioned(name, schema).where(F.col(BATCH) == F.lit(newest)).select(*schema.fieldNames())

    def written(self, name: str, part: str) -> list[int]:
        """The partitions that were written, those without rows included."""
        if not self.exists(name):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in files]
        return [int(n.partition("=")[2]) for n in names if n.startswith(f"{part}=")]

    def of_batch(self, name: str, schema: StructType, batch: int) -> DataFrame:
        return self.read_partitioned(name, schema).where(F.col(BATCH) == batch).select(*schema.fieldNames())

    def latest_version(self, name: str, schema: StructType, below: int | None = None) -> DataFrame:
        """The newest version of a versioned table (optionally the newest below ``below``)."""
        df = self.read_partitioned(name, schema, VERSION)
        if below is not None:
            df = df.where(F.col(VERSION) < below)
        newest = df.agg(F.max(VERSION).alias("_newest"))
        return df.join(newest, F.col(VERSION) == F.col("_newest"), "left_semi").select(*schema.fieldNames())

    # -- writing -----------------------------------------------------------
    def _write(self, df: DataFrame, name: str, part: str, value: int) -> None:
        """Replaces one partition, also by no rows: an overwrite driven by the rows would keep the old ones."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={value}")

    def write_batch(self, df: DataFrame, name: str, batch: int) -> None:
        if name not in DAY_PARTITIONED:
            self._write(df, name, BATCH, batch)
            return
        (
            df.withColumn(BATCH, F.lit(batch).cast("long"))
            .withColumn(DAY, chain_day())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, DAY)
            .parquet(self.path(name))
        )

    def write_version(self, df: DataFrame, name: str, version: int) -> None:
        self._write(df, name, VERSION, version)

    def write_snapshot(
        self, df: DataFrame, name: str, build_time_col: str = "build_time", instants: Collection[int] = ()
    ) -> None:
        """Replace the snapshots present in ``df`` (one partition per build time).

        Rows are clustered by snapshot first, so each snapshot is one file
        rather than one small file per writing task.  Earlier snapshots of the
        ``instants`` (epoch seconds) that have no rows now are emptied.
        """
        earlier = {i * 1_000_000 for i in instants} & set(self.written(name, SNAPSHOT))
        if earlier:
            df = df.persist()
            now = {row[0] for row in df.select(F.unix_micros(F.col(build_time_col))).distinct().collect()}
            for stale in sorted(earlier - now):
                self._write(df.limit(0), name, SNAPSHOT, stale)
        (
            df.withColumn(SNAPSHOT, F.unix_micros(F.col(build_time_col)))
            .repartition(SNAPSHOT)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT)
            .parquet(self.path(name))
        )
        if earlier:
            df.unpersist()

    def replace_snapshot(self, df: DataFrame, name: str, as_of: int) -> None:
        """Makes ``df`` the only rows of the snapshot built at ``as_of`` (epoch seconds), even if it is empty."""
        self._write(df.hint("rebalance"), name, SNAPSHOT, as_of * 1_000_000)

    def read_snapshots(self, name: str, schema: StructType) -> DataFrame:
        return self.read(name, schema, SNAPSHOT)


def few(ids: DataFrame) -> DataFrame:
    """``ids`` (or other short rows) marked to be sent to every task if there are at most ``FEW_IDS``."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new shared folder and reads it back, so that Spark knows its size."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_days(rows: DataFrame) -> Column:
    """Whether a stored row lies on a day on which one of ``rows`` was created (true of all beyond a thousand days)."""
    days = [row[0] for row in rows.select(chain_day()).distinct().limit(1001).collect()]
    if len(days) > 1000:
        return F.lit(True)
    found = F.coalesce(F.col(DAY).isin([day for day in days if day is not None]), F.lit(False))
    return found | F.col(DAY).isNull() if None in days else found


def _long_field(name: str) -> StructField:
    return StructField(name, LongType(), True)
