"""End-to-end tests of the five pipeline stages on a synthetic corpus with one case per stage."""

import random

import corpus_pipeline
from ledgerloom.llm.corpus import DOCUMENT_COLUMNS, store
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of


def write_tables(spark, data_dir, docs_df, benchmark_items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_document_and_keeps_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_rows = [(i, random_text(rng, 200)) for i in range(30)]
    benchmark_text = random_text(rng, 30)
    unique_text = random_text(rng, 100)
    dirty_rows = [
        (100, "4 8 15 16 23 42"),
        (101, clean_rows[0][1]),
        (102, f"{clean_rows[1][1]}?\n{unique_text}"),
        (103, f"{clean_rows[2][1]} {random_text(rng, 10)}"),
        (104, f"{random_text(rng, 100)} {benchmark_text}"),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, [*clean_rows, *dirty_rows, *edge_case_rows()])
    )
    data_dir = write_tables(spark, tmp_path, docs_df, [(1, benchmark_text)])
    expected_dtypes = docs_df.select(*DOCUMENT_COLUMNS).dtypes

    remaining_ids = {row[0] for row in clean_rows + dirty_rows}
    for (_, stage), removed_id in zip(
        corpus_pipeline.STAGES, (100, 101, 103, 104), strict=False
    ):
        docs_df = store(stage(spark, with_conflicting_columns(docs_df), data_dir))
        remaining_ids.remove(removed_id)
        assert docs_df.dtypes == expected_dtypes
        assert [
            doc_id for (doc_id,) in rows_of(docs_df.filter("doc_id < 9000"), "doc_id")
        ] == sorted(remaining_ids)
    assert rows_of(docs_df.filter("doc_id < 9000"), "doc_id", "text") == [
        *clean_rows,
        (102, unique_text),
    ]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(
        docs_df, "doc_id"
    )


def test_duplicate_document_is_removed_including_short_lines(spark, tmp_path):
    text = f"{random_text(random.Random(2), 50)}\n\nThe end."
    docs_df = corpus(spark, [(1, text), (2, text)])
    deduplicated_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert rows_of(deduplicated_df, "doc_id", "text") == [(1, text)]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, corpus(spark, []), [])
    ).isEmpty()
