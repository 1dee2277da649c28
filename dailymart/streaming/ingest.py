"""Load landing files as they arrive, as a restartable stream.

The stream lists the landing folder (`binaryFile`, paths and times only; file
contents are never read through it). Each micro-batch records the files that
arrived, then loads the days that are now complete and accepted and not loaded
yet, with the warehouse load of `dailymart.plans.warehouse`. A day whose last
file arrives late is loaded when it arrives, replaying any later loaded days so
that the result equals loading in date order. A file landing a second time under
a loaded name loads nothing again. Only the day lists reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.operators import gates
from dailymart.plans.warehouse import Warehouse
from dailymart.schemas import FEEDS, STAGED_ORDERS
from dailymart.sources.tables import Landing
from dailymart.streaming.changelog import ChangeLog, run_available

# Arrival times are kept as wall-clock time in the session time zone, like the listing's landed_at.
ARRIVALS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

# The columns of Spark's binaryFile source; `content` is never selected, so files are not read.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def landing_stream(spark: SparkSession, landing_folder: str, files_per_batch: int = 64) -> DataFrame:
    """File arrivals below `landing_folder`, oldest first: name and modification time."""
    listing = (spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
               .option("maxFilesPerTrigger", files_per_batch).load(landing_folder))
    return listing.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"))


def arrived_listing(listing: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Listing rows of files that have arrived: same name, landed no later than the arrival."""
    seen = arrivals.groupBy("file_name").agg(F.max("arrived_at").alias("_arrived_at"))
    return (listing.join(seen, "file_name")
            .where(F.col("landed_at") <= F.col("_arrived_at")).drop("_arrived_at"))


def ingest(spark: SparkSession, landing_root: str, landing_folder: str, warehouse_root: str,
           folder: str, files_per_batch: int = 64) -> DataFrame:
    """Run the ingest stream over the files available now; the committed staged orders.

    `landing_root` holds the landing tables the loads read, `landing_folder` the
    files whose arrival triggers them, `folder` the stream's checkpoint and log.
    """
    listing = Landing(spark, landing_root).landed_files
    # Tables and the calendar exist before the first file arrives.
    Warehouse(spark, landing_root, warehouse_root).define_tables()
    log = ChangeLog(spark, f"{folder}/arrivals", ["file_name", "arrived_at"], ARRIVALS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        seen = arrived_listing(listing, log.changes())
        complete = (gates.increment_completeness(seen).groupBy("ds")
                    .agg(F.count_if("present").alias("feeds")).where(F.col("feeds") == len(FEEDS)))
        house = Warehouse(spark, landing_root, warehouse_root, listing=seen)
        loaded = set(house.loaded_days())
        candidates = [r["ds"] for r in complete.select("ds").collect() if r["ds"] not in loaded]
        if candidates:
            house.load(candidates, skip_loaded=True)

    run_available(landing_stream(spark, landing_folder, files_per_batch), sink, f"{folder}/checkpoint",
                  output_mode="append")
    house = Warehouse(spark, landing_root, warehouse_root)
    return house.table("staged_orders").select(*STAGED_ORDERS.fieldNames())
