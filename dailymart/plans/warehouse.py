"""The warehouse load: staging, star schema and quarantine written as Parquet tables.

A `Warehouse` binds a landing folder (the feeds and the prior dimensions) to a
warehouse folder it writes. `load(days)` is the one load step; a daily refresh,
a backfill and a full rebuild are all calls of it, and `withdraw(days)` undoes it:

1. The gate report decides which days may load; nothing is written for a
   rejected day, and a backfill logs it as skipped with the reason.
2. The accepted days are staged together. A line key belongs to the earliest loaded day
   that has it, so a load may also move lines of other days between staging and
   quarantine; only days that share such a key are written anew (`keyed_lines`).
3. The sales fact is written for the days whose staged lines changed, and for those with
   lines on dates that the calendar has gained.
4. City, item and customer dimensions follow from the prior dimensions and the staged
   lines. Days after all loaded ones extend the last dimensions; any other change
   derives them from all staged lines, so the order of loads never matters. The periods that
   customers spent in each city are spliced anew for those with lines in changed days.
5. The load's manifest makes all of it readable in one step (`day_store`). A stopped load is
   resumed by loading the same days again.

Everything Spark's driver handles is one row per business day (the gate report and
the manifest), never the feed volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart import schemas
from dailymart.functions.columns import fits_decimal
from dailymart.operators import customers, dimensions, facts, gates, staging
from dailymart.operators.calendar import calendar_for_listing
from dailymart.plans.keyed_lines import OUTCOME, KeyedLines
from dailymart.sources.day_store import DayStore, StoreState, days_together, deal_days
from dailymart.sources.tables import Landing

LOADED = "loaded"
SKIPPED = "skipped"
WITHDRAWN = "withdrawn"
# Size of one written file that the day partitions aim at.
TARGET_FILE_BYTES = 512 * 1024 * 1024

LOAD_LOG = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("reason", T.StringType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])

ROW_LABEL = T.StructField("row_label", T.LongType(), False)
STAGED_ORDERS_STORED = T.StructType([*schemas.STAGED_ORDERS.fields, ROW_LABEL])
FIRST_LINE = [T.StructField("first_ds", T.DateType(), True), T.StructField("first_label", T.LongType(), True)]
F_SALES_STORED = T.StructType([*schemas.F_SALES.fields, T.StructField("ds", T.DateType(), False)])
PRICES_STORED = T.StructType([*schemas.STAGED_PRICES.fields, T.StructField("ds", T.DateType(), False)])

# Tables derived from all loads together, written whole: name -> stored schema.
WHOLE_TABLES = {
    "d_city": T.StructType([*schemas.D_CITY.fields, *FIRST_LINE]),
    "d_item": T.StructType([*schemas.D_ITEM.fields, *FIRST_LINE]),
    "d_customer": T.StructType([*schemas.D_CUSTOMER.fields, *FIRST_LINE, T.StructField("city_at", T.TimestampNTZType(), True)]),
    "dimension_quarantine": T.StructType([*schemas.DIMENSION_QUARANTINE.fields, *FIRST_LINE]),
}
# The periods that customers spent in each city.
CITY_PERIODS = T.StructType([
    T.StructField("customer_id", T.LongType(), False), T.StructField("valid_from", T.DateType(), False),
    T.StructField("city_id", T.LongType(), False), T.StructField("valid_to", T.DateType(), True)])
TABLES = {
    "staged_orders": STAGED_ORDERS_STORED,
    "order_quarantine": schemas.ORDER_QUARANTINE,
    "staged_activity": schemas.STAGED_ACTIVITY,
    "staged_research": schemas.STAGED_RESEARCH,
    "f_sales": F_SALES_STORED,
    "staged_prices": schemas.STAGED_PRICES,
    **WHOLE_TABLES,
}
CITY_HISTORY = "d_customer_history"


class DayRejected(gates.GateFailed):
    """A requested day did not pass completeness or the gates."""


def skip_reason(row) -> str:
    if not row["complete"]:
        return "incomplete: not all four files landed"
    if row["order_customers"] <= schemas.GATE_MIN_CUSTOMERS_EXCLUSIVE:
        return "order gate: too few distinct customers"
    return "activity gate: too few distinct customers"


def order_lines(store: DayStore) -> KeyedLines:
    """Order lines with their outcome, from which staged orders and the order quarantine are read."""
    return KeyedLines(store, "order_lines", schemas.ORDER_LOG, fits_decimal("payment_amount", 10, 2))


def activity_lines(store: DayStore) -> KeyedLines:
    return KeyedLines(store, "activity_lines", T.StructType([*schemas.STAGED_ACTIVITY.fields, ROW_LABEL]))


def staged_orders(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(OUTCOME) == staging.STAGED).select(
        *[F.col(f.name).cast(f.dataType) for f in STAGED_ORDERS_STORED.fields])


def order_quarantine(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(OUTCOME) != staging.STAGED).select("uniq_id", "ds", "row_label", F.col(OUTCOME).alias("reason"))


class Warehouse:
    """A warehouse folder loaded from one landing folder."""

    def __init__(self, spark: SparkSession, landing_root: str, root: str, listing: DataFrame | None = None):
        """`listing` replaces the landing folder's listing, e.g. with the files a stream has seen so far."""
        self.spark = spark
        self.landing = Landing(spark, landing_root)
        if listing is not None:
            self.landing.use_table("landed_files", listing)
        self.store = DayStore(spark, root)
        self.orders, self.activity = order_lines(self.store), activity_lines(self.store)
        self._gate_rows: dict[dt.date, dict] = {}
        self._all_gates = False
        self._files_per_day: dict[str, int] = {}

    def files_per_day(self, feed: str) -> int:
        """Files per day partition for a feed: its largest landed file over the target size."""
        if feed not in self._files_per_day:
            biggest = (self.landing.landed_files.where(F.col("feed") == feed)
                       .agg(F.max("size_bytes")).first()[0]) or 0
            self._files_per_day[feed] = max(1, -(-int(biggest) // TARGET_FILE_BYTES))
        return self._files_per_day[feed]

    # --- reads -----------------------------------------------------------------------------

    def loaded_days(self, state: StoreState | None = None) -> list[dt.date]:
        return sorted((state or self.store.state()).days.get("order_lines", {}))

    def prior(self, table: str) -> DataFrame:
        """A dimension before any load, with the columns that loads keep; the quarantine is empty then."""
        given = {"d_city": self.landing.city_dim, "d_item": self.landing.item_dim, "d_customer": self.landing.customer_dim}.get(table)
        schema = WHOLE_TABLES[table]
        if given is None:
            return self.spark.createDataFrame([], schema)
        given = dimensions.with_lineage(given, ("city_at", "timestamp_ntz"))
        return given.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def table(self, name: str, state: StoreState | None = None, days: Collection[dt.date] | None = None) -> DataFrame:
        """A table as it is now or as of an earlier state; `days` restricts a day-partitioned one to some business days."""
        state = state or self.store.state()
        if name == "staged_orders":
            return staged_orders(self.orders.read(state, days))
        if name == "order_quarantine":
            return order_quarantine(self.orders.read(state, days))
        if name == "staged_activity":
            return self.activity.read(state, days).where(F.col(OUTCOME) == staging.STAGED).select(*schemas.STAGED_ACTIVITY.fieldNames())
        if name == "staged_prices":
            prices = self.store.read_days(state, "price_snapshots", PRICES_STORED, days)
            latest = prices.agg(F.max("ds").alias("ds"))
            return prices.join(F.broadcast(latest), "ds", "left_semi").select(*schemas.STAGED_PRICES.fieldNames())
        if name == "d_calendar":
            folder = self.store.folder(name, state.tables.get(name, 0))
            return self.spark.read.parquet(folder) if name in state.tables else calendar_for_listing(self.landing.landed_files)
        if name == "load_log":
            rows = [(e["load"], dt.date.fromisoformat(e["ds"]), e["status"], e["reason"], dt.datetime.fromisoformat(e["at"]))
                    for e in state.log]
            return self.spark.createDataFrame(rows, LOAD_LOG)
        if name in WHOLE_TABLES:
            return self.store.read_table(state, name, WHOLE_TABLES[name]) if name in state.tables else self.prior(name)
        if name == CITY_HISTORY:
            return self.store.read_table(state, name, CITY_PERIODS)
        return self.store.read_days(state, name, TABLES[name], days)

    def define_tables(self) -> DataFrame:
        """Create the warehouse with every table empty, and the calendar, unless it exists; one row per table."""
        state = self.store.state()
        created = not state.load
        if created:
            state = state.next()
            self._extend_calendar(state)
            self.store.commit(state)
        by_day = {"staged_orders", "order_quarantine", "staged_activity", "staged_research", "f_sales"}
        rows = [(name, "ds" if name in by_day else None, created) for name in [*TABLES, CITY_HISTORY, "d_calendar", "load_log"]]
        return self.spark.createDataFrame(rows, "table_name string, partitioned_by string, created boolean")

    # --- gates -----------------------------------------------------------------------------

    def gate_rows(self, days: Collection[dt.date] | None = None) -> dict:
        """The gate report, one row per business day, keyed by day.

        With `days`, only those days' feed rows are counted, which keeps a load of a few new days from scanning all.
        """
        missing = None if days is None else set(days) - self._gate_rows.keys()
        if not self._all_gates and (missing is None or missing):
            lf = self.landing
            orders, activity = lf.orders, lf.activity
            if missing is not None:
                orders, activity = (df.where(F.col("ds").isin(sorted(missing))) for df in (orders, activity))
            report = gates.daily_gate_report(lf.landed_files, orders, activity)
            if missing is not None:
                report = report.where(F.col("ds").isin(sorted(missing)))
            self._gate_rows |= {r["ds"]: r for r in report.collect()}
            self._all_gates = missing is None
        return self._gate_rows

    def accepted_days(self) -> list[dt.date]:
        return sorted(d for d, r in self.gate_rows().items() if r["accepted"])

    def latest_accepted_day(self) -> dt.date | None:
        return max(self.accepted_days(), default=None)

    def split_days(self, days: Iterable[dt.date]) -> tuple[list[dt.date], dict]:
        """(accepted days, {rejected day: reason})."""
        days = sorted(set(days))
        report = self.gate_rows(days)
        accepted, rejected = [], {}
        for d in days:
            row = report.get(d)
            if row is None:
                rejected[d] = "no file of this day in the landing listing"
            elif row["accepted"]:
                accepted.append(d)
            else:
                rejected[d] = skip_reason(row)
        return accepted, rejected

    # --- loads -----------------------------------------------------------------------------

    def load(self, days: Iterable[dt.date], strict: bool = False, skip_loaded: bool = False) -> dict:
        """Load the accepted ones of `days` as one batch; returns a summary.

        strict: raise DayRejected, writing nothing, when any day is rejected.
        skip_loaded: leave days that are loaded alone (resume); others are replaced. A loaded day that
        the gates now reject stays as it is.
        """
        accepted, rejected = self.split_days(days)
        if strict and rejected:
            raise DayRejected("; ".join(f"{d}: {why}" for d, why in sorted(rejected.items())))
        before = self.store.state()
        if skip_loaded:
            accepted = sorted(set(accepted) - set(self.loaded_days(before)))
        state = before.next()
        moved = self._change(before, state, accepted) if accepted else set()
        self._log(state, {d: (LOADED, None) for d in accepted} | {d: (SKIPPED, why) for d, why in rejected.items()})
        if accepted or rejected:
            self.store.commit(state)
        return {"batch_id": state.load, "loaded": accepted, "skipped": rejected, "moved": sorted(moved)}

    def withdraw(self, days: Iterable[dt.date]) -> dict:
        """Take loaded days out again, as if they had never been loaded; others of `days` change nothing."""
        before = self.store.state()
        days = sorted(set(days) & set(self.loaded_days(before)))
        if not days:
            return {"batch_id": before.load, "withdrawn": [], "moved": []}
        state = before.next()
        moved = self._change(before, state, days, withdrawn=True)
        self._log(state, {d: (WITHDRAWN, None) for d in days})
        self.store.commit(state)
        return {"batch_id": state.load, "withdrawn": days, "moved": sorted(moved)}

    @staticmethod
    def _log(state: StoreState, outcomes: dict[dt.date, tuple[str, str | None]]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
        state.log += [{"load": state.load, "ds": d.isoformat(), "status": s, "reason": why, "at": now}
                      for d, (s, why) in sorted(outcomes.items())]

    def _extend_calendar(self, state: StoreState) -> list[dt.date]:
        """Let the calendar cover the listing's business days; gives the dates that it has gained."""
        calendar = calendar_for_listing(self.landing.landed_files)
        known = self.table("d_calendar", state) if "d_calendar" in state.tables else calendar.limit(0)
        new = calendar.join(F.broadcast(known.select("date_id")), "date_id", "left_anti")
        dates = [r["date_actual"] for r in new.select("date_actual").collect()]
        if dates or "d_calendar" not in state.tables:
            self.store.write_table(state, "d_calendar", known.unionByName(new).coalesce(1))
        return dates

    def _change(self, before: StoreState, state: StoreState, days: list[dt.date], withdrawn: bool = False) -> set[dt.date]:
        """Write what follows from loading or withdrawing `days`; gives the other days whose order lines changed hands."""
        lf, store = self.landing, self.store
        others = set(self.loaded_days(before)) - set(days)
        if withdrawn:
            moved = self.orders.withdraw(state, days)
            self.activity.withdraw(state, days)
            for table in ("staged_research", "price_snapshots", "f_sales"):
                state.drop(table, days)
        else:
            listed = self.spark.createDataFrame([(d,) for d in days], "ds date")
            in_days = F.col("ds").isin(days)  # a literal list reaches the scans
            orders, activity = lf.orders.where(in_days), lf.activity.where(in_days)
            deal = self._dealing(schemas.ORDER_FEED, orders, others)
            found = staging.order_outcomes(orders, listed, lf.landed_files, *deal)
            moved = self.orders.change(state, found, days, self.files_per_day(schemas.ORDER_FEED), dealt=bool(deal))
            deal = self._dealing(schemas.ACTIVITY_FEED, activity, others)
            actions = staging.action_outcomes(activity, *deal)
            self.activity.change(state, actions, days, self.files_per_day(schemas.ACTIVITY_FEED), dealt=bool(deal))
            store.write_days(state, "staged_research", staging.stage_research(lf.research.where(in_days), listed), days,
                             self.files_per_day(schemas.RESEARCH_FEED), ("category_id", "geo_id", "date_id"))
            store.write_days(state, "price_snapshots", lf.prices.where(in_days).select("product_name", "price", "ds").distinct(), days)

        gained = self._extend_calendar(state)
        stale = {*moved, *([] if withdrawn else days), *self._days_with_lines_on(before, gained, others)}
        if stale:
            fact = facts.labelled_sales_fact(self.table("staged_orders", state, stale), self.table("d_calendar", state))
            store.write_days(state, "f_sales", fact, stale, dealt=True)

        self._splice_cities(before, state, {*moved, *days})

        # Days after all others only add to the dimensions, which can then go on from the last ones.
        goes_on = not withdrawn and not set(days) & set(self.loaded_days(before)) and (not others or min(days) > max(others))
        base = before if goes_on else StoreState()
        self._write_dimensions(base, state, self.table("staged_orders", state, days if goes_on else None))
        return moved

    def _dealing(self, feed: str, rows: DataFrame, others: set[dt.date]) -> list[Callable[[DataFrame], DataFrame]]:
        """How to deal out a feed's rows that had to move, if all the rest can be written where they are; else nothing."""
        if others or not days_together(rows):  # with other days loaded, lines meet theirs by key first
            return []
        return [lambda moved: deal_days(moved, self.files_per_day(feed), ("uniq_id",))]

    def _splice_cities(self, before: StoreState, state: StoreState, touched: set[dt.date]) -> None:
        """Write the city periods of customers with lines in the `touched` days anew; all others keep theirs."""
        lines, history = self.table("staged_orders", state), self.table(CITY_HISTORY, before)
        if CITY_HISTORY in before.tables:
            theirs = [self.table("staged_orders", s, touched).select("customer_id") for s in (before, state)]
            changed = theirs[0].union(theirs[1]).distinct()
            lines, history = lines.join(changed, "customer_id", "left_semi"), history.join(changed, "customer_id", "left_anti")
        self.store.write_table(state, CITY_HISTORY, history.unionByName(customers.city_periods(customers.cities_by_day(lines))))

    def _days_with_lines_on(self, before: StoreState, dates: list[dt.date], days: set[dt.date]) -> set[dt.date]:
        """Those of `days` that have staged lines on some dates, as when lines are dated ahead of the calendar."""
        if not dates or not days:
            return set()
        lines = self.table("staged_orders", before, days).where(F.col("date_time") >= F.lit(min(dates)).cast("timestamp_ntz"))
        return {r["ds"] for r in lines.where(F.to_date("date_time").isin(dates)).select("ds").distinct().collect()}

    def _write_dimensions(self, base: StoreState, state: StoreState, lines: DataFrame) -> None:
        """Dimensions after `lines`, starting from those of `base`."""
        quarantine, known = self.table("dimension_quarantine", base), self.table("d_customer", base)

        def kept_out(dimension: str) -> DataFrame:
            return quarantine.where(F.col("dimension") == dimension)

        d_city, d_item = self.table("d_city", base), self.table("d_item", base)
        # New keys are few beside the lines, and read for the ids, the rows and the quarantine.
        cities = dimensions.named_candidates(lines, d_city, "city_id", "city_name", kept_out("city")).persist(StorageLevel.MEMORY_AND_DISK)
        items = dimensions.named_candidates(lines, d_item, "item_id", "item_name", kept_out("item")).persist(StorageLevel.MEMORY_AND_DISK)
        d_city, q_city = dimensions.city_dimension(lines, d_city, candidates=cities)
        d_item, q_item = dimensions.item_dimension(lines, d_item, candidates=items)
        profiles = dimensions.customer_profiles(lines).persist(StorageLevel.MEMORY_AND_DISK)
        candidates = dimensions.customer_candidates(profiles, known, kept_out("customer")).persist(StorageLevel.MEMORY_AND_DISK)
        added, q_customer = dimensions.customer_dimension_insert(lines, known, candidates=candidates)
        updated = dimensions.merge_customer_cities(known, lines, profiles)
        for name, df in (("d_city", d_city), ("d_item", d_item), ("d_customer", updated.unionByName(added.select(*updated.columns))),
                         ("dimension_quarantine", quarantine.unionByName(q_city).unionByName(q_item).unionByName(q_customer))):
            self.store.write_table(state, name, df.select(*[F.col(f.name).cast(f.dataType) for f in WHOLE_TABLES[name].fields]))
        for kept in (cities, items, candidates, profiles):
            kept.unpersist()

    # --- reports ---------------------------------------------------------------------------

    def row_counts(self) -> DataFrame:
        """Rows of every staging, mart and quarantine table in its current state."""
        state = self.store.state()
        names = [*TABLES, "d_calendar"]
        rows = [(n, self.table(n, state).count()) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")

    def skipped_days(self) -> DataFrame:
        """Days that the log lists as skipped, with the latest reason, unless they are loaded."""
        state = self.store.state()
        loaded = {d.isoformat() for d in self.loaded_days(state)}
        reasons = {e["ds"]: e["reason"] for e in state.log if e["status"] == SKIPPED and e["ds"] not in loaded}
        return self.spark.createDataFrame([(dt.date.fromisoformat(d), why) for d, why in sorted(reasons.items())], "ds date, reason string")


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def backfill(wh: Warehouse, start: dt.date, end: dt.date, days_per_batch: int | None = 31) -> list[dict]:
    """Load every accepted day from start to end in date order, in batches of days.

    Each batch takes effect on its own, so a stopped backfill resumes at the first
    missing batch when run again; loaded days are never loaded twice.
    `days_per_batch=None` loads the whole range as one batch.
    """
    days = days_between(start, end)
    wh.gate_rows(days)
    days_per_batch = days_per_batch or len(days)
    return [wh.load(days[i:i + days_per_batch], skip_loaded=True) for i in range(0, len(days), days_per_batch)]


def daily_refresh(wh: Warehouse, ds: dt.date) -> dict:
    """Refresh one day; raises DayRejected, writing nothing, when the day is rejected."""
    return wh.load([ds], strict=True)
