"""Batched appends of staged rows into an external relational database table.

Each Spark task opens one connection and inserts its partition in batches of
`batch_size` rows, so every row is written (no batch ever stops early) and the
write parallelism is the number of partitions, capped by `max_connections` to
spare the database. The caller supplies the JDBC URL, the driver class and the
credentials; nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 101


def append_rows(df: DataFrame, url: str, table: str, driver: str, user: str | None = None,
                password: str | None = None, batch_size: int = DEFAULT_BATCH_SIZE,
                max_connections: int = 16) -> None:
    """Append every row of `df` to `table` through JDBC, `batch_size` rows per round trip."""
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("driver", driver)
              .option("batchsize", batch_size).option("numPartitions", max_connections)
              .option("isolationLevel", "READ_COMMITTED"))
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    writer.save()
