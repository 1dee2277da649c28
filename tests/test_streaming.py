"""Streaming jobs: stopping and restarting from the checkpoint gives the one-run result."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dailymart import schemas
from dailymart.operators import retention
from dailymart.streaming import reports

ORDER_COLUMNS = ("ds date, row_label bigint, uniq_id string, date_time timestamp_ntz, city_id bigint, "
                 "city_name string, customer_id bigint, first_name string, last_name string, item_id bigint, "
                 "item_name string, quantity bigint, payment_amount decimal(12,2), status string")


def _day_rows(day, n):
    rows = []
    for i in range(n):
        key = f"k{(i * 7 + day.day) % 23}"     # keys repeat inside a day and across days
        when = dt.datetime.combine(day, dt.time(i % 24)) - dt.timedelta(days=i % 3)  # some late lines
        status = ("refunded", "shipped", "Refunded", None)[i % 4]
        rows.append((day, i, key, when, i % 3, "C", 1000 if i % 5 == 0 else i % 9, "A", "B", 100 + i % 4,
                     "thing", 1 + i % 2, Decimal(i) + Decimal("0.25") if i % 6 else None, status))
    return rows


def _write_days(spark, folder, days, start):
    for k, day in enumerate(days):
        path = f"{folder}/day={day.isoformat()}"
        spark.createDataFrame(_day_rows(day, 30), ORDER_COLUMNS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (start + k, start + k))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_and_reports_survive_a_restart(spark):
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(6)]
    base = tempfile.mkdtemp(prefix="dailymart-stream-")
    src = f"{base}/input"
    _write_days(spark, src, days[:3], 1_700_000_000)
    schema = spark.read.parquet(src).drop("day").schema

    def run(kind, folder):
        stream = reports.file_stream(spark, src, schema, files_per_batch=2)
        if kind == "dedup":
            return reports.order_dedup(spark, stream, folder)
        if kind == "gate":
            return reports.gate_counts(spark, stream, folder)
        if kind == "revenue":
            return reports.daily_revenue(spark, stream, folder)
        return reports.retention_stream(spark, stream, folder)

    kinds = ("dedup", "gate", "revenue", "retention")
    for kind in kinds:
        run(kind, f"{base}/{kind}")                          # first run sees three days, then stops
    _write_days(spark, src, days[3:], 1_700_000_100)
    resumed = {kind: _sorted(run(kind, f"{base}/{kind}")) for kind in kinds}

    everything = spark.read.parquet(src).drop("day")
    first = everything.withColumn("_r", F.row_number().over(
        _by_key("uniq_id", "ds", "row_label"))).where("_r = 1").drop("_r")
    assert resumed["dedup"] == _sorted(first.select(*schema.fieldNames()))
    gate = everything.groupBy("ds").agg(F.count_distinct("customer_id").alias("distinct_customers"))
    assert resumed["gate"] == _sorted(gate.select("ds", "distinct_customers",
                                                  (F.col("distinct_customers") > 3).alias("passed")))
    signed = F.when(F.col("status") == "refunded", -F.col("payment_amount")).otherwise(F.col("payment_amount"))
    revenue = everything.groupBy(F.to_date("date_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(signed).cast("decimal(20,2)").alias("net_revenue"))
    assert resumed["revenue"] == _sorted(revenue)
    assert resumed["retention"] == _sorted(retention.customer_retention(everything))
    assert set(reports.STEP1.fieldNames()) <= set(retention.customer_period_orders(everything).columns)
    assert schemas.RETENTION.fieldNames() == retention.customer_retention(everything).columns


def test_state_of_a_stream_lies_on_disk(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    _write_days(spark, f"{tmp_path}/input", [dt.date(2024, 5, 1)], 1_700_000_000)
    schema = spark.read.parquet(f"{tmp_path}/input").drop("day").schema
    reports.order_dedup(spark, reports.file_stream(spark, f"{tmp_path}/input", schema), str(tmp_path))
    settings = (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in settings
    assert spark.conf.get(provider) == before


def test_a_repeat_in_a_later_batch_does_not_replace_the_first_copy(spark, tmp_path):
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(4)]
    for day in days:  # "once-..." comes on one day, "again" and NULL on all
        rows = [(day, i, key) for i, key in enumerate(("again", f"once-{day}", None))]
        spark.createDataFrame(rows, "ds date, row_label long, uniq_id string").coalesce(1).write.parquet(f"{tmp_path}/input/day={day}")
    stream = reports.file_stream(spark, f"{tmp_path}/input", spark.read.parquet(f"{tmp_path}/input").drop("day").schema)
    found = sorted(reports.order_dedup(spark, stream, str(tmp_path)).select("uniq_id", "ds").collect(), key=str)
    assert found == sorted([("again", days[0]), (None, days[0]), *[(f"once-{d}", d) for d in days]], key=lambda r: f"Row(uniq_id={r[0]!r}, ds={r[1]!r})")


def test_retention_stores_what_each_batch_adds_and_keeps_no_other_state(spark, tmp_path):
    days = [dt.date(2024, 5, 6), dt.date(2024, 5, 7)]  # of one week
    for k, day in enumerate(days):
        when = dt.datetime.combine(day, dt.time(9))
        rows = [(when, 1, 10, "shipped", Decimal("5.00")), (when, None, 10, "refunded", Decimal("2.00")),
                (when, 2 + k, 11, None, None), (when, 3, None, "shipped", Decimal("1.00")), (None, 1, 10, "shipped", Decimal("1.00"))]
        path = f"{tmp_path}/input/day={day}"
        spark.createDataFrame(rows, "date_time timestamp_ntz, customer_id long, item_id long, status string, "
                                    "payment_amount decimal(10,2)").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + k, 1_700_000_000 + k))
    lines = spark.read.parquet(f"{tmp_path}/input").drop("day")
    found = reports.retention_stream(spark, reports.file_stream(spark, f"{tmp_path}/input", lines.schema), str(tmp_path))
    # Lines without a time or an item belong to no row.
    assert _sorted(found) == _sorted(retention.customer_retention(lines.where("date_time is not null and item_id is not null")))
    added = spark.read.parquet(f"{tmp_path}/state").where("customer_id = 1 and period_id is not null")
    assert _sorted(added.select("batch_id", "order_count")) == [(0, 1), (1, 1)]
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")


def _by_key(key, *order):
    from pyspark.sql import Window

    return Window.partitionBy(key).orderBy(*order)
