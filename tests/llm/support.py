"""Small corpora for testing the training-data operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.llm.corpus import BROADCAST_SETTING
from tests.support import create_df, create_session_with_config

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row key kind value line lines line_no chars keys digest size node label block count token"
    " score rank host path rule verdict canonical listed kept distance length offset item row_id"
    " n_words n_lines vector cohort draw slot held_out _key_hash"
).split()


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = ((*row, "en", "web")[:3] + (*row, "web", "web")[3:4] for row in rows)
    return create_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session with broadcast joins disabled, so every lookup uses the large-table path."""
    return create_session_with_config(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu ra se ti"
) -> str:
    """Generate random words of up to four syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering text and ID edge cases.

    Includes null, empty, blank, unusual and very long text, a duplicate row, and null and
    duplicate IDs.
    """
    rng = random.Random(7)
    duplicate_text = random_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t\r\x0b\x0c ",
        "one",
        "ÉCOLE Straße 東京 \U0001f600 a\x00b İ <|endoftext|> it's  two\n\n lines  x ",
        "12345 !!! 678",
        "x" * 5000,
        random_text(rng, 220_000),
    ]
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(texts)]
    return [
        *rows,
        *[(first_id + 20, duplicate_text, "en", "web")] * 2,
        (first_id + 20, random_text(rng, 40), "en", "web"),
        (None, random_text(rng, 40), None, None),
    ]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
