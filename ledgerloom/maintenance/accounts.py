"""Apply the account update feed: current state, change history and point-in-time lookups.

Each update is a complete new version of an account row. Updates arrive out of order, so versions
are ordered by ``changed_at``, with ``seq_no`` as the tiebreaker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from ledgerloom.functions.compare import differing_fields
from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    last_before,
    next_value,
    scan_groups,
    sum_before,
)
from ledgerloom.operators.ranking import top_n
from ledgerloom.plans import star
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.shaping import cast_accounts, add_missing_columns
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.schemas import DIM_ACCOUNT_COLUMNS
from ledgerloom.storage.merge import MergeResult, merge_into
from ledgerloom.storage.parquet import run_concurrently
from ledgerloom.storage.table import Table

TRACKED_FIELDS = ("customer_id", "account_status", "product_tier", "credit_limit")

_VALID_UPDATE_CONDITION = "account_id IS NOT NULL AND changed_at IS NOT NULL"


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert valid updates to dimension rows with trailing ``changed_at`` and ``seq_no``."""
    return star.to_dim_accounts(
        cast_accounts(updates.filter(_VALID_UPDATE_CONDITION)), "changed_at", "seq_no"
    )


def snapshot_to_versions(accounts: DataFrame) -> DataFrame:
    """Convert dimension rows to baseline versions that sort before every update."""
    return accounts.selectExpr(
        "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS seq_no"
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return updates missing ``account_id`` or ``changed_at``, with a rejection ``reason``."""
    reason = expr("if(account_id IS NULL, 'NO_ID', 'NO_CHANGE_TIME')")
    return updates.filter(f"NOT ({_VALID_UPDATE_CONDITION})").withColumn(
        "reason", reason
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each account."""
    return top_n(versions, ["account_id"], "changed_at DESC NULLS LAST, seq_no DESC", 1)


def with_version_columns(dimension: DataFrame) -> DataFrame:
    """Add any missing version metadata columns, which are null for the initial extract.

    An update sets ``changed_at`` and ``seq_no``. A daily extract sets ``delivery_no`` and uses its
    cutoff time as ``changed_at``.
    """
    return add_missing_columns(
        dimension, changed_at="timestamp", seq_no="long", delivery_no="long"
    )


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> MergeResult:
    """Upsert each account's latest update into ``dim_accounts``, unless the stored row is newer.

    Invalid updates are quarantined idempotently, so replaying them adds no duplicates.
    """
    table = warehouse.gold("dim_accounts")
    quarantine = warehouse.quarantine("rejected_updates")
    stored = with_version_columns(table.read()).selectExpr(
        "account_id", "struct(changed_at, seq_no) held"
    )
    changes = (
        lookup_join(
            newest_versions(updates_to_versions(updates)),
            stored,
            ["account_id"],
            "left",
        )
        .filter("held IS NULL OR struct(changed_at, seq_no) >= held")
        .drop("held")
    )
    invalid_updates = get_invalid_updates(updates)
    if quarantine.exists():
        invalid_updates = invalid_updates.exceptAll(quarantine.read())
    merge_result, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_into(table, changes, "account_id"),
        lambda: quarantine.append(invalid_updates),
    )
    warehouse.publish_names()
    return merge_result


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the accounts added or changed between two versions of the dimension."""
    before = old.select("account_id", struct(*DIM_ACCOUNT_COLUMNS).alias("old"))
    after = new.select("account_id", struct(*DIM_ACCOUNT_COLUMNS).alias("new"))
    return (
        after.join(before, "account_id", "left")
        .filter("NOT old <=> new")
        .withColumn("differences", differing_fields("old", "new", DIM_ACCOUNT_COLUMNS))
        .selectExpr(
            "account_id",
            "if(old IS NULL, 'ADDED', 'CHANGED') AS change_type",
            "if(old IS NULL, NULL, differences) AS changed_fields",
            "old.account_status AS old_status",
            "new.account_status AS new_status",
            "old.current_balance AS old_balance",
            "new.current_balance AS new_balance",
        )
    )


def build_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per account and period of unchanged tracked fields."""
    versions = snapshot_to_versions(accounts).unionByName(updates_to_versions(updates))
    states = top_n(versions, ["account_id", "changed_at"], "seq_no DESC", 1).select(
        "account_id", "changed_at", struct(*TRACKED_FIELDS).alias("state")
    )
    window_args = (["account_id"], ["changed_at"])
    with_previous = scan_groups(states, *window_args, previous=last_before("state"))
    changes = with_previous.filter("NOT state <=> previous").drop("previous")
    periods = scan_groups(
        changes,
        *window_args,
        earlier=sum_before("1"),
        valid_to=next_value("changed_at"),
    )
    return periods.selectExpr(
        "account_id",
        "earlier + 1 AS version_no",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_account_state(
    events: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each event to its account's owner, status and credit limit as of the event time."""
    state_columns = ("customer_id", "account_status", "credit_limit")
    versions = snapshot_to_versions(accounts).unionByName(updates_to_versions(updates))
    history = versions.selectExpr(
        "account_id", "changed_at AS transaction_timestamp", "seq_no", *state_columns
    )
    event_keys = events.select(
        "seq_no", "transaction_id", "account_id", "transaction_timestamp"
    )
    return asof_join(
        event_keys, history, ["account_id"], "transaction_timestamp", "state"
    ).selectExpr(
        *event_keys.columns,
        """CASE
            WHEN state IS NULL THEN 'NONE'
            WHEN state.transaction_timestamp IS NULL THEN 'EXTRACT'
            ELSE 'UPDATE'
        END AS state_source""",
        "state.transaction_timestamp AS state_since",
        *(f"state.{name}" for name in state_columns),
    )


def get_or_create_account_dimension(warehouse: Warehouse, ledger: Ledger) -> Table:
    """Return the ``dim_accounts`` table, creating it from the extract if it doesn't exist."""
    table = warehouse.gold("dim_accounts")
    if not table.exists():
        table.replace(ledger.accounts)
    return table


def upsert_dim_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert accounts into the dimension and return each row with its ``merge_action``."""
    warehouse = Warehouse.under(spark, out_dir)
    ledger = Ledger(spark, data_dir)
    get_or_create_account_dimension(warehouse, ledger)
    merge_result = apply_updates(warehouse, ledger.feed("account_updates"))
    return merge_result.with_actions().select(*DIM_ACCOUNT_COLUMNS, "merge_action")


def dim_accounts_version_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the updated dimension and return its diff against the previous version."""
    warehouse = Warehouse.under(spark, out_dir)
    ledger = Ledger(spark, data_dir)
    table = get_or_create_account_dimension(warehouse, ledger)
    previous_version = table.latest().number
    apply_updates(warehouse, ledger.feed("account_updates"))
    return compare_versions(table.read(previous_version), table.read())


def account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each account's owner, status, tier and credit limit as contiguous validity periods."""
    ledger = Ledger(spark, data_dir)
    history = build_history(ledger.accounts, ledger.feed("account_updates"))
    return replace_and_read(
        Warehouse.under(spark, out_dir).gold("account_history"), history
    )


def events_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live event with its account's state as of the event time."""
    ledger = Ledger(spark, data_dir)
    return with_account_state(
        ledger.events, ledger.accounts, ledger.feed("account_updates")
    )
