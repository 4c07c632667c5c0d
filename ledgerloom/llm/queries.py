"""Jobs that run each operator on a directory of ``documents``, ``pages`` and ``benchmark`` tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ledgerloom.llm.corpus import read_corpus, sanitize_utf8
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.html_extraction import extract_main_text
from ledgerloom.llm.jaccard import find_jaccard_groups
from ledgerloom.llm.language import identify_language, train_dictionaries
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from ledgerloom.llm.ngram_model import train_ngram_model
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.pseudonyms import pseudonymize
from ledgerloom.llm.quality import evaluate_quality
from ledgerloom.llm.scoring import score_documents
from ledgerloom.llm.tokens import tokenize_into_pieces

# Spark config key for the secret used to generate surrogates.
SECRET_SETTING = "spark.ledgerloom.surrogateSecret"

SEQUENCE_TOKENS = 2048

_TRIAL_KEY = "for trials only"

log = logging.getLogger(__name__)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with consistent, unique surrogates."""
    key = spark.conf.get(SECRET_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can test guesses against surrogates",
            SECRET_SETTING,
        )
    return pseudonymize(read_corpus(spark, data_dir, "documents"), key.encode())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels as a test set."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    prediction = identify_language(
        sanitize_utf8(), train_dictionaries(documents.filter(~held_out))
    )
    classified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality statistics and flag outliers within each language and source."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: its size, matched items and position."""
    tables = (read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        "get(matches, 0).start AS first_hit_word",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence."""
    return packing_manifest(read_corpus(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's placement, with its token ids replaced by their checksum."""
    pieces = tokenize_into_pieces(documents, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the corpus, holding out 10% as a test set."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=10, fold=0)
    model = train_ngram_model(documents, learn_from=~held_out)
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using DOM paths selected by voting across its host's pages."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    groups = find_jaccard_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is held out of training. Null ids are always held out."""
    doc_fold = crc32(col("doc_id").cast("string")) % folds
    return coalesce(doc_fold == fold, lit(True))
