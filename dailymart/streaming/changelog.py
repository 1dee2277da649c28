"""A change log sink for update-mode streams on plain Parquet.

Parquet cannot update rows in place, so each micro-batch's updated rows are
written to their own folder, `batch_id=<n>`, replacing that folder if the batch is
replayed after a restart. The current value of a key is its row from the latest
batch that emitted it; a streaming aggregation emits the full new value of every
key it touches, so that row is the key's whole state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.sources.storage import read_or_none

BATCH_COLUMN = "batch_id"

#: A stream's state lies on the executors' disks, so it can outgrow their memory; a batch stores only what it changed.
_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


class ChangeLog:
    """Updated rows per micro-batch under `path`, keyed by `keys`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = list(partition_by)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's updated rows (idempotent per batch id)."""
        writer = updates.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.batch_path(batch_id))

    def changes(self) -> DataFrame:
        """Every written row with its batch id; empty before the first batch."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        df = read_or_none(self.spark, self.path, full)
        return df if df is not None else self.spark.createDataFrame([], full)

    def current(self, changes: DataFrame | None = None) -> DataFrame:
        """One row per key: the row of the latest batch that emitted the key."""
        changes = self.changes() if changes is None else changes
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames())


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Settings for queries that start within; they are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Run a streaming query over everything available now, then stop.

    `sink(batch_df, batch_id)` handles each micro-batch. The checkpoint records
    source offsets and operator state, so a later run resumes after the last
    committed batch.
    """
    with _state_on_disk(stream.sparkSession):
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
