"""Test language identification for held-out accuracy and rejection of unidentifiable text."""

import random
import zlib

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.corpus import sanitize_utf8
from ledgerloom.llm.language import (
    identify_language,
    filter_identified_documents,
    train_dictionaries,
)
from ledgerloom.llm.queries import document_languages
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_feed_rows, get_sample_data_dir, rows_of

# Syllables for two synthetic languages.
SYLLABLES = {"en": "ba de ki lo mu ra se ti", "xx": "sch tz ung ver ach pf ein üb"}


def make_labelled_documents():
    rng = random.Random(1)
    languages = ["en"] * 40 + ["xx"] * 30
    return [
        (i, random_text(rng, 150, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def test_held_out_documents_are_identified(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_feed_rows(get_sample_data_dir("sf0.01"), "documents")
    }
    rows = document_languages(spark, get_sample_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_prediction_uses_full_text_and_rejects_low_margins(spark):
    rng = random.Random(2)
    dictionaries = train_dictionaries(corpus(spark, make_labelled_documents()))
    texts = [
        random_text(rng, 2000, SYLLABLES["en"])
        + " "
        + random_text(rng, 20_000, SYLLABLES["xx"]),
        random_text(rng, 80, SYLLABLES["xx"]).upper().replace(" ", "!! "),
        random_text(rng, 300, "ля жо шу пы гэ"),
        None,
        "",
        "12 + 34 × 5",
    ]
    prediction_col = identify_language(col("text"), dictionaries).alias("verdict")
    predictions = (
        corpus(spark, enumerate(texts))
        .select("doc_id", prediction_col)
        .select("doc_id", "verdict.*")
    )
    mixed, uppercase, unknown_script, *no_letters = predictions.orderBy(
        "doc_id"
    ).collect()
    assert (mixed.lang_pred, uppercase.lang_pred, uppercase.rejected) == (
        "xx",
        "xx",
        False,
    )
    assert unknown_script.rejected and unknown_script.lang_pred in dictionaries
    assert {(row.lang_pred, row.score, row.rejected) for row in no_letters} == {
        ("und", 0.0, True)
    }


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    limits = {"sample_rows": 4, "excerpt_chars": 50}
    dictionaries = train_dictionaries(
        corpus(spark, make_labelled_documents()), **limits
    )
    assert list(dictionaries) == ["en", "xx"] and len(dictionaries["en"]) <= 4 * 51
    assert (
        train_dictionaries(
            corpus(spark, make_labelled_documents()[::-1] * 2).repartition(5), **limits
        )
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        train_dictionaries(corpus(spark, make_labelled_documents()), max_languages=1)


def test_edge_case_rows_are_filtered_independently(spark):
    documents = with_conflicting_columns(
        corpus(spark, [*make_labelled_documents(), *edge_case_rows()])
    )
    identified = filter_identified_documents(documents)
    ids = [doc_id for (doc_id,) in rows_of(identified, "doc_id")]
    assert identified.columns == documents.columns
    assert set(range(70)) | {None, 9007} <= set(ids) and ids.count(9020) == 3
    assert not {9000, 9001, 9002, 9005} & set(ids)


def test_handles_single_language_missing_labels_and_empty_input(spark):
    assert (
        filter_identified_documents(
            corpus(spark, make_labelled_documents()[:40])
        ).count()
        == 40
    )
    assert (
        filter_identified_documents(
            corpus(spark, [(1, "some words", None), (2, None, None)])
        ).count()
        == 2
    )
    assert filter_identified_documents(corpus(spark, [])).isEmpty()
    # Deliberately invalid UTF-8 bytes.
    invalid_utf8 = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_utf8.select(
            identify_language(sanitize_utf8(), {})["lang_pred"]
        ).first()[0]
        == "und"
    )
    assert (
        invalid_utf8.select(
            identify_language(sanitize_utf8(), {"en": b"a"})["lang_pred"]
        ).first()[0]
        == "en"
    )
