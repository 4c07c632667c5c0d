"""Job registry. Each job takes ``(spark, data_dir)`` and returns its result."""

from ledgerloom.analytics import (
    balances,
    customers,
    fraud,
    network,
    payments,
    portfolio,
    sketches,
)
from ledgerloom.maintenance import accounts, age_bands, cycle, facts, increments, recent
from ledgerloom.models import anomalies, categories, forecast, habits, risk
from ledgerloom.plans import batch, bronze, gold, pipeline, silver
from ledgerloom.quality import (
    audits,
    conservation,
    deliveries,
    lifecycle,
    links,
    profiling,
    quarantine,
    reconciliation,
    report,
    rule_table,
)
from ledgerloom.streaming import accounts as live_accounts
from ledgerloom.streaming import (
    activity,
    arrivals,
    freshness,
    intake,
    overdrafts,
    reversals,
    rollover,
    spending,
)
from ledgerloom.streaming import balances as live_balances
from ledgerloom.streaming import recent as live_recent

_LAYER_JOBS = (
    bronze.bronze_accounts,
    bronze.bronze_customers,
    bronze.bronze_transactions,
    silver.silver_accounts,
    silver.silver_customers,
    silver.silver_transactions,
    gold.dim_accounts,
    gold.dim_customers,
    gold.fact_transactions,
    batch.raw_lines_to_gold,
    pipeline.batch_run,
    pipeline.batch_then_stream_run,
)
_QUALITY_JOBS = (
    report.dq_report,
    report.dq_daily_trend,
    report.dq_flags_after_typing,
    rule_table.dq_rule_hits,
    rule_table.dq_rule_change_impact,
    quarantine.duplicate_quarantine,
    quarantine.orphan_quarantine,
    quarantine.malformed_line_quarantine,
    profiling.source_column_profile,
    profiling.date_format_violations,
    profiling.domain_variants,
    conservation.conservation_check,
    deliveries.delivery_file_report,
    lifecycle.account_date_conflicts,
    links.dimension_link_check,
    audits.surrogate_key_audit,
    audits.batch_stream_reconciliation,
    reconciliation.daily_balance_reconciliation,
    audits.audit_sample,
)
_MAINTENANCE_JOBS = (
    accounts.upsert_dim_accounts,
    accounts.dim_accounts_version_diff,
    accounts.account_history,
    accounts.events_with_account_state,
    age_bands.age_band_refresh,
    facts.merge_fact_transactions,
    facts.fact_month_backfill,
    facts.orphan_replay,
    increments.incremental_load,
    recent.merge_recent_transactions,
    cycle.gold_catalog_publish,
    cycle.warehouse_maintenance_cycle,
)
_STREAMING_JOBS = (
    live_balances.stream_current_balances,
    live_balances.stream_cold_start,
    live_balances.current_balances,
    live_recent.stream_recent_transactions,
    live_recent.recent_transactions,
    live_accounts.stream_account_upserts,
    intake.stream_dedup,
    intake.stream_dq_flags,
    arrivals.stream_file_ledger,
    arrivals.stream_late_events,
    activity.stream_channel_windows,
    activity.stream_activity_sessions,
    overdrafts.stream_overdraft_alerts,
    reversals.stream_reversal_matching,
    spending.stream_segment_top_spend,
    freshness.stream_live_freshness,
    freshness.freshness_sla,
    rollover.stream_extract_rollover,
)
_ANALYTICS_JOBS = (
    balances.running_balances,
    balances.monthly_statements,
    balances.average_daily_balances,
    portfolio.accounts_by_province,
    portfolio.credit_exposure,
    portfolio.dormant_accounts,
    portfolio.account_cohort_activity,
    customers.customer_profiles,
    customers.top_spend_categories,
    customers.category_affinity,
    payments.volume_subtotals,
    payments.recurring_payments,
    payments.session_summaries,
    payments.reversal_matching,
    fraud.double_charges,
    fraud.debit_velocity,
    fraud.impossible_travel,
    fraud.amount_outliers,
    network.shared_device_groups,
    network.hops_to_failed_kyc,
    network.device_risk_spread,
    sketches.approx_active_accounts,
    sketches.approx_amount_quantiles,
    sketches.approx_frequent_values,
)
_MODEL_JOBS = (
    habits.customer_habit_clusters,
    risk.risk_score_model,
    categories.merchant_category_model,
    forecast.daily_volume_forecast,
    anomalies.transaction_anomaly_scores,
)

JOBS = {
    job.__name__: job
    for job in (
        *_LAYER_JOBS,
        *_QUALITY_JOBS,
        *_MAINTENANCE_JOBS,
        *_STREAMING_JOBS,
        *_ANALYTICS_JOBS,
        *_MODEL_JOBS,
    )
}
