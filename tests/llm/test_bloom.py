"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest

from ledgerloom.llm import bloom
from ledgerloom.llm.bloom import flag_possible_matches, selective_join
from tests.llm.support import without_broadcasts
from tests.support import rows_of

KEYS = ["doc", "line_no"]


def make_line_keys(spark, step):
    """Create keys for every ``step``-th of 20,000 lines. The first document has a null ID."""
    return spark.range(0, 20_000, step).selectExpr(
        "struct(nullif(id DIV 10, 0) AS doc_id) AS doc", "int(id % 10) AS line_no", "id"
    )


def test_flags_all_matching_keys_with_few_false_positives(spark):
    flagged_df = flag_possible_matches(
        make_line_keys(spark, 1), make_line_keys(spark, 8), KEYS, 2500
    )
    candidate_ids = {
        row_id for (row_id,) in rows_of(flagged_df.filter("suspected"), "id")
    }
    assert flagged_df.count() == 20_000
    assert candidate_ids >= set(range(0, 20_000, 8)) and len(candidate_ids) < 2500 + 100


@pytest.mark.parametrize("way", ["broadcast", "screened", "shuffled"])
def test_selective_join_returns_same_matches_for_every_strategy(
    spark, monkeypatch, way
):
    if way != "broadcast":
        spark = without_broadcasts(spark)
    if way == "shuffled":
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    right_df = make_line_keys(spark, 8).withColumnRenamed("id", "partner")
    joined_df = selective_join(make_line_keys(spark, 1), right_df, KEYS)
    assert joined_df.columns == [*KEYS, "id", "partner"]
    assert rows_of(joined_df, "id", "partner") == [
        (row_id, row_id) for row_id in range(0, 20_000, 8)
    ]
    assert selective_join(
        make_line_keys(spark, 1), right_df.filter("partner < 0"), KEYS
    ).isEmpty()
