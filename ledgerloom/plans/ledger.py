"""Lazy views of the cleaned ledger, backed by either raw feeds or warehouse tables."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.dedup import first_copies
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import shaping, star
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality.rules import RuleConfig, load_rules
from ledgerloom.sources.feeds import read_feed

# Date range and extraction date of the batch extract. Jobs accept overrides as parameters.
EXTRACT_START = date(2025, 10, 1)
EXTRACT_END = date(2026, 3, 31)
EXTRACT_DATE = date(2026, 4, 1)

# Session config: a batch run's output directory. Lets reports avoid shuffling the raw feed.
WAREHOUSE_SETTING = "spark.ledgerloom.warehouse"


@dataclass(frozen=True)
class Ledger:
    """Views equivalent to the silver and gold tables, for jobs that read the feeds directly.

    Nothing is computed or stored here. A job's plan reads only the feeds and columns it uses.
    """

    spark: SparkSession
    data_dir: str
    rules_path: str | None = None
    as_of: date = EXTRACT_DATE

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    @cached_property
    def rules(self) -> RuleConfig:
        return load_rules(self.rules_path)

    @cached_property
    def accounts(self) -> DataFrame:
        """The account dimension."""
        typed_df = shaping.cast_accounts(self.feed("raw_accounts"))
        return star.to_dim_accounts(star.deduplicate_dimension(typed_df, "account_id"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        typed_df = shaping.cast_customers(self.feed("raw_customers"), self.as_of)
        return star.to_dim_customers(
            star.deduplicate_dimension(typed_df, "customer_id")
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """Typed transactions from the batch extract, deduplicated to the first occurrence."""
        typed_df = shaping.cast_transactions(self.feed("raw_transactions"))
        return first_copies(typed_df, "transaction_id")

    @cached_property
    def events(self) -> DataFrame:
        """Typed events from the streaming feed, deduplicated to the first occurrence."""
        return first_copies(
            shaping.cast_transactions(self.feed("stream_events")), "transaction_id"
        )

    @cached_property
    def flagged(self) -> DataFrame:
        """Transactions with their ``dq_flag``."""
        return self.rules.flag(self._screened, self.accounts)

    @cached_property
    def linked(self) -> DataFrame:
        """Flagged transactions joined to the dimensions, with a ``reason`` for each orphan."""
        joined_df = star.join_dimensions(self._screened, self.accounts, self.customers)
        return self.rules.flag(joined_df, self.accounts)

    @cached_property
    def owners(self) -> DataFrame:
        """``account_id`` and ``customer_id`` of the accounts whose customer exists."""
        accounts = self.accounts.select("account_id", "customer_id")
        customer_ids = self.customers.select("customer_id")
        return lookup_join(accounts, customer_ids, ["customer_id"], "left_semi")

    @cached_property
    def facts(self) -> DataFrame:
        """Transactions whose account and customer exist, enriched with ``customer_id``."""
        return lookup_join(self.transactions, self.owners, ["account_id"])

    @cached_property
    def _screened(self) -> DataFrame:
        typed_df = shaping.cast_transactions(self.feed("raw_transactions"))
        return first_copies(self.rules.screen(typed_df), "transaction_id")


@dataclass(frozen=True, kw_only=True)
class StoredLedger(Ledger):
    """Ledger views backed by a batch run's tables, which are already typed and deduplicated."""

    warehouse: Warehouse

    @cached_property
    def accounts(self) -> DataFrame:
        return self.warehouse.dimensions()[0]

    @cached_property
    def customers(self) -> DataFrame:
        return self.warehouse.dimensions()[1]

    @cached_property
    def transactions(self) -> DataFrame:
        return self.warehouse.silver("transactions").read()

    @cached_property
    def flagged(self) -> DataFrame:
        return self.transactions

    @cached_property
    def linked(self) -> DataFrame:
        return star.join_dimensions(self.transactions, self.accounts, self.customers)


def open_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Return a ledger backed by the session's warehouse if configured, otherwise by the feeds."""
    if warehouse_dir := spark.conf.get(WAREHOUSE_SETTING, None):
        return StoredLedger(
            spark, data_dir, warehouse=Warehouse.under(spark, warehouse_dir)
        )
    return Ledger(spark, data_dir)
