"""Data quality rules, reports and audits."""
