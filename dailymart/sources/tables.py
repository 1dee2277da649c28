"""Access to the landing tables of a warehouse folder.

A landing folder holds one Parquet table per feed (`order_log`, `activity_log`,
`research_log`, `price_list`), the folder listing `landed_files`, and the prior
state of three dimensions (`customer_dim`, `city_dim`, `item_dim`). Reads are lazy:
filters and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "order_log", "activity_log", "research_log", "price_list", "landed_files",
    "customer_dim", "city_dim", "item_dim",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass
class Landing:
    """The landing tables of one folder, read on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def use_table(self, name: str, df: DataFrame) -> None:
        """Use `df` in place of the folder's table `name`."""
        self._cache[name] = df

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("order_log")

    @property
    def activity(self) -> DataFrame:
        return self.table("activity_log")

    @property
    def research(self) -> DataFrame:
        return self.table("research_log")

    @property
    def prices(self) -> DataFrame:
        return self.table("price_list")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def customer_dim(self) -> DataFrame:
        return self.table("customer_dim")

    @property
    def city_dim(self) -> DataFrame:
        return self.table("city_dim")

    @property
    def item_dim(self) -> DataFrame:
        return self.table("item_dim")
