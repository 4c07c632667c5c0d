"""Storage layout and accessors for the batch tables."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.config import OutputPaths
from ledgerloom.schemas import DIM_ACCOUNT_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS
from ledgerloom.storage.catalog import publish_view
from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.scratch import resolve_output_folder
from ledgerloom.storage.table import Table

_STAR_TABLE_COLUMNS = {
    "dim_customers": DIM_CUSTOMER_COLUMNS,
    "dim_accounts": DIM_ACCOUNT_COLUMNS,
    "fact_transactions": FACT_COLUMNS,
}


@dataclass(frozen=True)
class Warehouse:
    """Access to the bronze, silver, gold, quarantine and report tables."""

    spark: SparkSession
    paths: OutputPaths

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        out_dir: str | None = None,
        database: str | None = None,
    ) -> "Warehouse":
        """Return a warehouse with the default layout in ``out_dir``, or scratch space if unset."""
        paths = OutputPaths.under(resolve_output_folder(spark, out_dir))
        return cls(spark, replace(paths, catalog_database=database))

    def bronze(self, name: str) -> Table:
        return Table(self.spark, f"{self.paths.bronze_path}/{name}")

    def silver(self, name: str) -> Table:
        partition_by = "transaction_date" if name == "transactions" else None
        return Table(self.spark, f"{self.paths.silver_path}/{name}", partition_by)

    def gold(self, name: str) -> Table:
        partition_by = "transaction_date" if name == "fact_transactions" else None
        return Table(self.spark, f"{self.paths.gold_path}/{name}", partition_by)

    def quarantine(self, name: str) -> Table:
        return Table(self.spark, f"{self.paths.quarantine_path}/{name}")

    def report(self, name: str) -> Table:
        return Table(self.spark, f"{self.paths.reports_path}/{name}")

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Read the current account and customer dimensions."""
        accounts = self.gold("dim_accounts").read().select(*DIM_ACCOUNT_COLUMNS)
        return accounts, self.gold("dim_customers").read().select(*DIM_CUSTOMER_COLUMNS)

    def publish_names(self) -> None:
        """Publish the star schema as catalog views, if this or an earlier run set a database.

        Dimensions are published first, so every visible fact has a matching account and customer.
        """
        marker_path = f"{self.paths.gold_path}/_catalog_database"
        fs = FileSystem(self.spark, marker_path)
        database = self.paths.catalog_database
        if database:
            fs.replace_text(marker_path, database)
        elif fs.exists(marker_path):
            database = fs.read_text(marker_path)
        for name, columns in _STAR_TABLE_COLUMNS.items() if database else ():
            publish_view(self.gold(name), database, name, columns)


def replace_and_read(table: Table, df: DataFrame, **options: Any) -> DataFrame:
    """Overwrite the table with :meth:`Table.replace` and read it back."""
    table.replace(df, **options)
    return table.read()
