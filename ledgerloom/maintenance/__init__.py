"""Maintenance jobs that modify published tables: merges, backfills, replays and history."""
