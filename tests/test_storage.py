"""Test atomic, exactly-once table writes and the location and cleanup of scratch storage."""

import re
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom import cli
from ledgerloom.errors import ConfigError, IntegrityError
from ledgerloom.storage.catalog import publish_view
from ledgerloom.storage.merge import (
    BUCKETS_SETTING,
    combine_into_partitions,
    open_bucketed_table,
    merge_into,
)
from ledgerloom.storage.parquet import run_concurrently
from ledgerloom.storage.scratch import materialize, scratch_scope, shared_root
from ledgerloom.storage.table import Step, Table, read_table
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    rows_of,
    create_session_with_config,
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key string, value int")


def refuse(_rows):
    raise IntegrityError("refused")


def test_table_can_be_overwritten_from_itself_and_retains_versions(spark, path):
    table = Table(spark, path)
    assert not table.exists()
    assert table.replace(create_key_value_df(spark, ("a", 1)), top="max(value)") == {
        "rows": 1,
        "top": 1,
    }
    for _ in range(5):
        table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert rows_of(read_table(spark, path)) == [("a", 6)]
    assert rows_of(read_table(spark, path, version=2)) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, path):
    table = Table(spark, path)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    with pytest.raises(IntegrityError, match="refused"):
        table.replace(spark.range(5), check=refuse)
    assert read_table(spark, path).count() == 2
    table.replace(spark.range(3))
    assert read_table(spark, path).count() == 3
    assert [
        len(table.stale_folders(retained_versions)) for retained_versions in (1, 2)
    ] == [3, 2]


def test_append_is_idempotent_per_step(spark, path):
    for step_number in (0, 1, 1):
        Table(spark, path).append(
            create_key_value_df(spark, ("a", step_number)), Step("feed", step_number)
        )
    assert rows_of(read_table(spark, path)) == [("a", 0), ("a", 1)]
    with pytest.raises(IntegrityError, match="lost its progress"):
        Table(spark, path).append(create_key_value_df(spark), Step("feed", 0))
    Table(spark, path).replace(create_key_value_df(spark))
    assert not Table(spark, path).has_taken(Step("feed", 1))


def test_single_write_populates_table_and_quarantine(spark, path):
    table = Table(spark, path)
    quarantine = Table(spark, f"{path}-quarantine")
    df = spark.range(3).selectExpr(
        "id", "if(id = 1, struct(id, 'odd' AS why), NULL) AS rejected"
    )
    with pytest.raises(IntegrityError):
        table.replace(df, on_rejected=refuse)
    assert not table.exists()
    assert table.replace(df, on_rejected=quarantine.replace) == {
        "rows": 2,
        "rejected": 1,
    }
    assert rows_of(table.read()) == [(0,), (2,)]
    assert rows_of(quarantine.read()) == [(1, "odd")]


def test_append_allows_new_columns_but_rejects_type_changes(spark, path):
    table = Table(spark, path)
    table.append(create_key_value_df(spark, ("a", 1)))
    table.append(create_df(spark, [("new", "b")], "note string, key string"))
    with pytest.raises(IntegrityError, match="value as int"):
        table.append(create_df(spark, [("c", "3")], "key string, value string"))
    assert rows_of(table.read()) == [("a", 1, None), ("b", None, "new")]


def test_missing_and_unreadable_tables_raise_different_errors(spark, path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    spark.range(1).write.parquet(path)
    with pytest.raises(IntegrityError, match="no readable table"):
        Table(spark, path).exists()


def test_merge_rewrites_only_partitions_with_matched_rows(spark, path):
    table = Table(spark, path, partition_by="value")
    table.replace(create_key_value_df(spark, ("a", 1), (None, 1), ("b", 2), ("c", 3)))
    unchanged_files = set(table.read_partitions(["2", "3"]).inputFiles())
    merge_result = merge_into(
        table, create_key_value_df(spark, ("a", 2), ("d", 4)), "key"
    )
    assert rows_of(merge_result.with_actions()) == [
        (None, 1, "KEPT"),
        ("a", 2, "UPDATED"),
        ("b", 2, "KEPT"),
        ("c", 3, "KEPT"),
        ("d", 4, "INSERTED"),
    ]
    assert unchanged_files < set(table.read().inputFiles())


def test_incremental_aggregation_reads_and_rewrites_only_affected_buckets(spark, path):
    table = open_bucketed_table(
        create_session_with_config(spark, {BUCKETS_SETTING: 20}), path, "key"
    )
    expected, input_row_counts = Counter(), []

    def sum_by_key(df):
        input_row_counts.append(df.count())
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    for step_number, keys in enumerate(
        [[f"k{i}" for i in range(2000)], [], [None], ["k7"], [None]]
    ):
        previous_folders = set(table.latest().folders)
        for _ in range(2):
            combine_into_partitions(
                table,
                create_key_value_df(spark, *((key, 1) for key in keys)),
                sum_by_key,
                Step("feed", step_number),
            )
        expected.update(keys)
        assert not step_number or len(
            previous_folders - set(table.latest().folders)
        ) == len(keys)
        table = open_bucketed_table(spark, path, "key")
    assert len(input_row_counts) == 5 and max(input_row_counts[1:]) < 200
    assert rows_of(read_table(spark, path)) == sort_rows(expected.items())


def create_dated_df(spark):
    day_expr = "if(id = 0, NULL, date_add('2026-03-01', int(id % 5))) AS day"
    return spark.range(0, 1000, numPartitions=16).selectExpr(day_expr, "id")


def test_date_partitions_have_one_file_each_and_support_pruning(spark, path):
    spark = create_session_with_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    Table(spark, path, partition_by="day").replace(create_dated_df(spark))
    stored_df = read_table(spark, path)
    assert rows_of(stored_df) == rows_of(create_dated_df(spark))
    assert len(stored_df.inputFiles()) == 6
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >",
        get_physical_plan(stored_df.filter("day > '2026-03-03'")),
    )


def test_catalog_view_exposes_consistent_snapshot(spark, path):
    table = Table(spark, path, partition_by="day")
    table.replace(create_dated_df(spark))
    publish_view(table, "storage", "dated", ["day", "id"])
    table.replace_partitions(
        create_df(spark, [(date(1, 1, 1), 7)], "day date, id long"), ["2026-03-02"]
    )
    assert rows_of(spark.table("storage.dated")) == rows_of(create_dated_df(spark))
    publish_view(table, "storage", "dated", ["day", "id"])
    assert rows_of(spark.newSession().sql("SELECT * FROM storage.dated")) == rows_of(
        table.read()
    )
    assert [folder.rpartition("/")[2] for folder in table.stale_folders(1)] == [
        "day=2026-03-02"
    ]


def test_compaction_preserves_rows_and_committed_steps(spark, path):
    table = Table(spark, path)
    for step_number in range(3):
        table.append(
            create_key_value_df(spark, ("a", step_number)), Step("feed", step_number)
        )
    assert cli.main(["compact", path]) == 0
    assert rows_of(table.read(), "value") == [(0,), (1,), (2,)]
    assert len(table.latest().folders) == 1 and table.has_taken(Step("feed", 2))


def test_scratch_files_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        scratch_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
