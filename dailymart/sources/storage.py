"""Folders and files that jobs write.

The warehouse itself is kept by `day_store`. Jobs that stage lines once for their own use replace whole
day partitions here (dynamic partition overwrite). A plan never overwrites a path it reads.

All folders live under a warehouse root that the caller names. Scratch work
(checkpoints, fresh warehouses of one-off jobs) goes under the cluster's shared
checkpoint folder, `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor shares for checkpoints, from `spark.checkpoint.dir`.

    Only a local session without the setting gets a fresh local folder; a cluster
    session without it is an error, since a machine-local folder would lose data
    when an executor goes away.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="dailymart-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/dailymart/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system and the Hadoop path of `path`, for listing and renaming where Spark has no call of its own."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when the folder does not exist."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def replace_days(df: DataFrame, path: str, partition: str = "ds", files_per_day: int = 1,
                 spread_by: tuple[str, ...] = ()) -> None:
    """Replace exactly the partitions present in `df`; other days stay as they are.

    Rows are first shuffled by (day, bucket), so each day is written as
    `files_per_day` files however many tasks produced it; without this a batch of
    many days would write one file per task and day. The buckets hash the
    `spread_by` columns, which spreads a large day over that many tasks.
    An empty frame changes nothing.
    """
    if files_per_day > 1 and spread_by:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(files_per_day))
        df = df.repartition(F.col(partition), bucket)
    else:
        df = df.repartition(F.col(partition))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
