"""Silver layer: typed accounts and customers, and deduplicated transactions with quality flags."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, struct, when

from ledgerloom import schemas
from ledgerloom.operators.dedup import (
    DUPLICATE_FLAG,
    mark_duplicates,
    build_duplicate_record_filter,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.screens import (
    build_key_filter,
    build_unmatched_key_filter,
    split_by_key_filters,
)
from ledgerloom.plans.ledger import EXTRACT_DATE
from ledgerloom.plans.shaping import (
    rebalance_by_date,
    existing_columns,
    with_ingestion_timestamp,
    cast_accounts,
    cast_customers,
    cast_transactions,
)
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.quality.rules import RuleConfig, load_rules
from ledgerloom.sources.feeds import read_feed
from ledgerloom.storage.table import REJECTED, Handler, Step


def build_silver_accounts(raw_df: DataFrame) -> DataFrame:
    """Cast raw accounts to the silver schema."""
    columns = (
        *schemas.SILVER_ACCOUNT_COLUMNS,
        *existing_columns(raw_df, "delivery_no"),
    )
    return with_ingestion_timestamp(cast_accounts(raw_df)).selectExpr(*columns)


def build_silver_customers(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Cast raw customers to the silver schema and assign age bands."""
    columns = (
        *schemas.SILVER_CUSTOMER_COLUMNS,
        *existing_columns(raw_df, "delivery_no"),
    )
    return with_ingestion_timestamp(cast_customers(raw_df, as_of)).selectExpr(*columns)


def publish_accounts(
    warehouse: Warehouse, raw_df: DataFrame, step: Step | None = None
) -> DataFrame:
    """Overwrite the silver accounts table with typed rows from ``raw_df``."""
    return replace_and_read(
        warehouse.silver("accounts"), build_silver_accounts(raw_df), step=step
    )


def publish_customers(
    warehouse: Warehouse, raw_df: DataFrame, as_of: date, step: Step | None = None
) -> DataFrame:
    """Overwrite the silver customers table with typed, age-banded rows from ``raw_df``."""
    return replace_and_read(
        warehouse.silver("customers"), build_silver_customers(raw_df, as_of), step=step
    )


def flag_and_reject_duplicates(
    marked: DataFrame, accounts: DataFrame, rules: RuleConfig
) -> DataFrame:
    """Cast and flag first occurrences, and mark duplicates as rejected with their raw values.

    Both are returned in one DataFrame so that a single write can handle them.
    """
    source_columns = marked.drop("account_id_known").columns
    duplicate_record = struct(*source_columns, lit(DUPLICATE_FLAG).alias("dq_flag"))
    routed = marked.withColumn(
        REJECTED, when(isnotnull("kept_seq_no"), duplicate_record)
    )
    if "delivery_no" in routed.columns:
        routed = routed.withColumn("origin", when(isnotnull("delivery_no"), "DAILY"))
    flagged = rules.flag(cast_transactions(routed), accounts)
    evolved_columns = existing_columns(routed, *schemas.EVOLVED_COLUMNS)
    return with_ingestion_timestamp(flagged).selectExpr(
        *schemas.SILVER_TRANSACTION_COLUMNS, *evolved_columns, REJECTED
    )


def build_silver_transactions(
    raw_df: DataFrame,
    accounts: DataFrame,
    rules: RuleConfig,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`flag_and_reject_duplicates` to raw transactions and rebalance by date.

    ``existing_ids`` holds the ``stored_seq_no`` of ids already in silver; all incoming rows with
    those ids are duplicates. Only candidate duplicates and rows that may have no matching account
    are shuffled by id and by account.
    """
    key_filters = [
        build_duplicate_record_filter(raw_df, "transaction_id"),
        build_unmatched_key_filter(raw_df, accounts, "account_id"),
    ]
    if existing_ids is not None:
        key_filters.append(build_key_filter(existing_ids, ["transaction_id"]))
    candidates, passthrough = split_by_key_filters(raw_df, *key_filters)
    marked = mark_duplicates(candidates, "transaction_id")
    if existing_ids is not None:
        marked = (
            lookup_join(marked, existing_ids, ["transaction_id"], "left")
            .withColumn("kept_seq_no", coalesce("stored_seq_no", "kept_seq_no"))
            .drop("stored_seq_no")
        )
    passthrough = passthrough.selectExpr(
        "*", "bigint(NULL) AS kept_seq_no", "true AS account_id_known"
    )
    marked, passthrough = (
        flag_and_reject_duplicates(df, accounts, rules) for df in (marked, passthrough)
    )
    return rebalance_by_date(marked.unionByName(passthrough))


def publish_transactions(
    warehouse: Warehouse,
    raw_df: DataFrame,
    raw_accounts: DataFrame,
    rules: RuleConfig,
    step: Step | None = None,
    check: Handler | None = None,
) -> DataFrame:
    """Overwrite silver transactions with deduplicated, flagged rows and quarantine duplicates."""
    accounts = raw_accounts.select("account_id").distinct()
    return replace_and_read(
        warehouse.silver("transactions"),
        build_silver_transactions(raw_df, accounts, rules),
        step=step,
        on_rejected=partial(
            warehouse.quarantine("duplicate_transactions").replace, step=step
        ),
        check=check,
        arranged=True,
    )


def silver_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load typed accounts into silver. Invalid amounts and dates become null; no row is dropped."""
    raw_df = read_feed(spark, data_dir, "raw_accounts")
    return publish_accounts(Warehouse.under(spark, out_dir), raw_df)


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Load typed customers into silver, each with its age band at ``as_of``."""
    raw_df = read_feed(spark, data_dir, "raw_customers")
    return publish_customers(Warehouse.under(spark, out_dir), raw_df, as_of)


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_path: str | None = None,
) -> DataFrame:
    """Deduplicate, cast and flatten transactions into silver, flagging them with the rule file.

    The first occurrence of each id is kept, even if flagged; only duplicates are quarantined.
    """
    return publish_transactions(
        Warehouse.under(spark, out_dir),
        read_feed(spark, data_dir, "raw_transactions"),
        read_feed(spark, data_dir, "raw_accounts"),
        load_rules(rules_path),
    )
