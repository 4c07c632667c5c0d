"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` schema and drop any extra columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgerloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus, store
from ledgerloom.llm.decontamination import remove_contaminated
from ledgerloom.llm.jaccard import deduplicate_by_jaccard
from ledgerloom.llm.language import filter_identified_documents
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from ledgerloom.llm.queries import packing_manifest


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null, empty and non-alphabetic text.

    Labels are only used to train the dictionaries; they may be null and are not modified.
    Duplicate rows are preserved.
    """
    return filter_identified_documents(docs.select(*DOCUMENT_COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed when the text changes. Unchanged documents pass through, even if null
    or empty. Rows with the same ID and text are not treated as duplicates of each other.
    """
    has_removed_lines = col("n_exact_removed") + col("n_near_removed") > 0
    return (
        remove_duplicate_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and empty texts never match other documents and are kept. Identical rows are deduplicated.
    """
    return deduplicate_by_jaccard(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return remove_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text counts as one EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
