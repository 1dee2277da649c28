"""City, item and customer dimensions.

Prior rows are never changed except the customer's city (slowly changing, type 1).
A natural key the prior dimension lacks is added once, with the name of its
first staged line by `(ds, row_label)`; later spellings never rename it. A new
key whose chosen name exceeds the mart column's length goes to quarantine. The
prior dimension's NULL key matches nothing, so it never hides a new key (a plain
anti-join, unlike SQL's `NOT IN`).

Per-key choices are aggregations (`min`/`max` of structs), which combine on the map
side: a key holding a third of all lines still reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.functions.columns import text_length
from dailymart.operators.keys import key_range, max_id, sequential_ids
from dailymart.schemas import CUSTOMER_NAME_LIMIT, MART_NAME_LIMIT

FIRST = ("ds", "row_label")


def _first_line(*names: str) -> Column:
    """The first line by (ds, row_label) of a group, with these columns of it; each value is held once, to move less."""
    return F.min(F.struct(*FIRST, *names)).alias("_first")


def unseen(lines: DataFrame, prior: DataFrame, key: str, excluded: DataFrame | None = None) -> DataFrame:
    """Rows whose key no prior row has; a NULL prior key matches nothing.

    `excluded` optionally lists more keys to leave out (`key_id`), such as keys
    quarantined by an earlier load, which must not come back under a later name.
    """
    known = prior.select(key).where(F.col(key).isNotNull())
    if excluded is not None:
        known = known.unionByName(excluded.select(F.col("key_id").alias(key)))
    return lines.join(known, key, "left_anti")


def with_lineage(dim: DataFrame, *extra: tuple[str, str]) -> DataFrame:
    """`dim` with the lineage columns first_ds and first_label (NULL on rows that lack them)."""
    wanted = (("first_ds", "date"), ("first_label", "bigint")) + extra
    for name, type_name in wanted:
        if name not in dim.columns:
            dim = dim.withColumn(name, F.lit(None).cast(type_name))
    return dim


def first_seen(lines: DataFrame, key: str, *names: str) -> DataFrame:
    """Per key: the names of its first line by (ds, row_label), and that line's ds and label."""
    return lines.groupBy(key).agg(_first_line(*names)).select(
        key, *[F.col(f"_first.{n}").alias(n) for n in names],
        F.col("_first.ds").alias("first_ds"), F.col("_first.row_label").alias("first_label"))


def latest_city(lines: DataFrame) -> DataFrame:
    """Per customer: latest line time, the city of a line at that time (largest city on ties), lines."""
    latest = F.max(F.struct("date_time", "city_id"))
    return lines.groupBy("customer_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("lines")).select(
        "customer_id", F.col("_l.date_time").alias("latest_at"), F.col("_l.city_id").alias("city_id"),
        "lines")


def named_candidates(lines: DataFrame, prior: DataFrame, key: str, name: str,
                     excluded: DataFrame | None = None) -> DataFrame:
    """New keys of a one-name dimension with their first name and first (ds, label)."""
    # Lines are reduced to a row per key first, so a hot key never meets the join's shuffle.
    return unseen(first_seen(lines, key, name), prior, key, excluded)


def split_by_length(candidates: DataFrame, names: list[str], limit: int) -> tuple[DataFrame, DataFrame]:
    """(accepted, too long): a candidate is too long when any chosen name exceeds `limit`."""
    too_long = F.lit(False)
    for n in names:
        too_long = too_long | F.coalesce(text_length(n) > limit, F.lit(False))
    flagged = candidates.withColumn("_too_long", too_long)
    return (flagged.where(~F.col("_too_long")).drop("_too_long"),
            flagged.where(F.col("_too_long")).drop("_too_long"))


def add_ids(new_rows: DataFrame, prior: DataFrame, key: str) -> DataFrame:
    """Ids for new rows after the prior largest id, in (first_ds, key) order, without gaps."""
    return sequential_ids(new_rows, ["first_ds", key], [F.col("first_ds"), key_range(key)],
                          start=max_id(prior))


def quarantine_rows(rejected: DataFrame, dimension: str, key: str, names: list[str], limit: int) -> DataFrame:
    """Quarantine rows: the chosen name (parts joined by a space, NULL parts left out)."""
    lengths = [F.coalesce(text_length(n), F.lit(0)) for n in names]
    return rejected.select(
        F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("key_id"),
        F.concat_ws(" ", *[F.col(n) for n in names]).alias("name") if len(names) > 1 else F.col(names[0]).alias("name"),
        F.lit(limit).cast("int").alias("limit_chars"),
        (F.greatest(*lengths) if len(lengths) > 1 else lengths[0]).cast("int").alias("max_length"),
        "first_ds", "first_label")


def grow_named_dimension(lines: DataFrame, prior: DataFrame, key: str, name: str,
                         dimension: str, limit: int = MART_NAME_LIMIT,
                         excluded: DataFrame | None = None, candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(dimension after the lines, quarantine) for city or item.

    `candidates` are those of `named_candidates` where the caller keeps them, since both results read them.

    The dimension is every prior row unchanged plus one row per accepted new key,
    with lineage columns `first_ds`, `first_label` (NULL on rows of the original
    dimension, kept on rows an earlier load added).
    """
    if candidates is None:
        candidates = named_candidates(lines, prior, key, name, excluded)
    accepted, rejected = split_by_length(candidates, [name], limit)
    added = add_ids(accepted, prior, key).select("id", key, name, "first_ds", "first_label")
    kept = with_lineage(prior).select("id", key, name, "first_ds", "first_label")
    return kept.unionByName(added), quarantine_rows(rejected, dimension, key, [name], limit)


def city_dimension(lines: DataFrame, prior: DataFrame, excluded: DataFrame | None = None,
                   candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    return grow_named_dimension(lines, prior, "city_id", "city_name", "city", excluded=excluded, candidates=candidates)


def item_dimension(lines: DataFrame, prior: DataFrame, excluded: DataFrame | None = None,
                   candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    return grow_named_dimension(lines, prior, "item_id", "item_name", "item", excluded=excluded, candidates=candidates)


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Per customer: the first line's names, ds and label, and the city and time of the latest line."""
    names = ("first_name", "last_name")
    latest = F.max(F.struct("date_time", "city_id")).alias("_latest")
    return lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_first_line(*names), latest).select(
        "customer_id", *[F.col(f"_first.{n}").alias(n) for n in names],
        F.col("_first.ds").alias("first_ds"), F.col("_first.row_label").alias("first_label"),
        F.col("_latest.city_id").alias("city_id"), F.col("_latest.date_time").alias("city_at"))


def customer_candidates(profiles: DataFrame, prior: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """The profiles of new customers."""
    return unseen(profiles, prior, "customer_id", excluded)


def customer_dimension_insert(lines: DataFrame, prior: DataFrame, excluded: DataFrame | None = None,
                              candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new customer rows with ids and lineage, quarantine of over-long names).

    `candidates` are those of `customer_candidates` where the caller keeps them, since both results read them.
    """
    names = ["first_name", "last_name"]
    accepted, rejected = split_by_length(
        customer_candidates(customer_profiles(lines), prior, excluded) if candidates is None else candidates, names, CUSTOMER_NAME_LIMIT)
    added = add_ids(accepted, prior, "customer_id").select(
        "id", "customer_id", "first_name", "last_name", "city_id", "first_ds", "first_label", "city_at")
    return added, quarantine_rows(rejected, "customer", "customer_id", names, CUSTOMER_NAME_LIMIT)


def customer_dimension_update(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """Every prior customer row; the city becomes that of the latest staged line, if any."""
    latest = latest_city(lines).select(
        "customer_id", F.col("city_id").alias("_city"), F.col("latest_at").alias("_at"))
    joined = prior.join(latest, "customer_id", "left")
    matched = F.col("_at").isNotNull()
    return joined.select(
        "id", "customer_id", "first_name", "last_name",
        F.when(matched, F.col("_city")).otherwise(F.col("city_id")).alias("city_id"),
        F.col("_at").alias("city_at"))


def merge_customer_cities(current: DataFrame, lines: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Type 1 city update of a dimension that already went through earlier loads.

    Every row of `current` is kept; a customer's city becomes that of the latest
    line among the new `lines`, but only when that line is later (by date_time,
    then city_id) than the line that set the stored city (`city_at`). Rows of the
    original dimension have no `city_at`, so any staged line wins. Loading days in
    date order therefore gives the city of the latest line over all of them.
    `profiles` are the `customer_profiles` of the lines where the caller keeps them.
    """
    current = with_lineage(current, ("city_at", "timestamp_ntz"))
    latest = (customer_profiles(lines) if profiles is None else profiles).select(
        "customer_id", F.col("city_id").alias("_city"), F.col("city_at").alias("_at"))
    joined = current.join(latest, "customer_id", "left")
    newer = F.col("_at").isNotNull() & (
        F.col("city_at").isNull()
        | (F.struct(F.col("_at"), F.col("_city")) > F.struct(F.col("city_at"), F.col("city_id"))))
    return joined.select(
        "id", "customer_id", "first_name", "last_name",
        F.when(newer, F.col("_city")).otherwise(F.col("city_id")).alias("city_id"),
        "first_ds", "first_label",
        F.when(newer, F.col("_at")).otherwise(F.col("city_at")).alias("city_at"))


def surrogate_keys(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """Ids of the new customers: prior max + 1, ... in (first_ds, customer_id) order."""
    added, _ = customer_dimension_insert(lines, prior)
    return added.select("customer_id", "first_ds", "id")


def unseen_keys(lines: DataFrame, city_dim: DataFrame, item_dim: DataFrame,
                customer_dim: DataFrame) -> DataFrame:
    """(dimension, key_id, lines) for every natural key a prior dimension lacks."""
    parts = []
    for dimension, key, prior in (("city", "city_id", city_dim), ("item", "item_id", item_dim),
                                  ("customer", "customer_id", customer_dim)):
        counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        parts.append(unseen(counts, prior, key).select(
            F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("key_id"), "lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUSTOMER_COLUMNS = ("id", "customer_id", "first_name", "last_name", "city_id")
