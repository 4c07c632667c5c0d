"""Replace PII with surrogates that are consistent and unique across a corpus.

The first pass collects the distinct entities. Spark then detects collisions: two entities sharing a
surrogate, or a surrogate equal to a real value. Lower-priority entities retry until no collisions
remain. Since an entity's surrogate is determined by the key and attempt number, the second pass
needs only the few retried entities, which avoids joining the full entity table to the texts.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, row_number, struct

from ledgerloom.errors import IntegrityError
from ledgerloom.llm.batches import map_batches, make_text_udf
from ledgerloom.llm.corpus import (
    document_key,
    prepare_lookup_table,
    store,
    store_with_metrics,
    sanitize_utf8,
)
from ledgerloom.llm.entities import find_mentions
from ledgerloom.llm.surrogates import (
    GIVEN_NAME_KINDS,
    generate_surrogate,
    match_original_format,
)
from ledgerloom.operators.joins import lookup_join

_MAX_ATTEMPTS = 64
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_REWRITTEN_SCHEMA = (
    "text string, entities array<struct<kind: string, start: long, stop: long>>"
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``n_entities`` and ``entities`` for each row.

    Replaces names, email and IP addresses, phone, card, account and identity numbers, and
    credentials. An entity gets the same surrogate regardless of location or formatting, and
    distinct entities get distinct surrogates. Only given names can map to a real value from the
    corpus. ``entities`` lists each surrogate's ``kind`` and character span in the new text.

    Texts without PII are unchanged, and nulls stay null. Duplicate rows and rows with null ids each
    produce a result, and other columns are ignored. The real values remain in scratch storage until
    the application ends.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = documents.select(document_key(), sanitize_utf8())
    detect_udf = make_text_udf(
        _extract_entities, "array<struct<kind: string, value: string>>"
    )
    mentions = store(
        texts.select("doc", detect_udf("text").alias("entities")).select(
            "doc", inline("entities")
        )
    )
    retried = resolve_collisions(mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), key)
    retries_by_doc = (
        lookup_join(mentions, prepare_lookup_table(retried), _ENTITY_KEY_COLUMNS)
        .groupBy("doc")
        .agg(collect_set(struct(*_ENTITY_KEY_COLUMNS, "attempt")).alias("retried"))
    )
    rewrite_udf = make_text_udf(partial(_rewrite_texts, key), _REWRITTEN_SCHEMA)
    return (
        lookup_join(texts, prepare_lookup_table(retries_by_doc), ["doc"], "left")
        .select("doc.doc_id", rewrite_udf("text", "retried").alias("new"))
        .selectExpr(
            "doc_id",
            "new.text",
            "bigint(size(new.entities)) AS n_entities",
            "new.entities",
        )
    )


def resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind``, ``value`` and final ``attempt`` for entities whose first surrogate collides.

    ``entities`` must be distinct. Real values take precedence over surrogates, then earlier
    attempts over later ones, with ties going to the smaller entity value.
    """
    proposals = store(_propose_surrogates(entities, key, 0))
    reserved = proposals.filter(~col("kind").isin(*GIVEN_NAME_KINDS))
    all_candidates = candidates_to_check = proposals.unionByName(
        reserved.withColumns({"surrogate": col("value"), "attempt": lit(-1)})
    )
    precedence = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
    for attempt in range(_MAX_ATTEMPTS):
        entities_to_retry, metrics = store_with_metrics(
            candidates_to_check.withColumn("rank", row_number().over(precedence))
            .filter(f"rank > 1 AND attempt = {attempt}")
            .select(*_ENTITY_KEY_COLUMNS)
        )
        if not metrics["rows"]:
            retries = all_candidates.filter("attempt > 0").groupBy(*_ENTITY_KEY_COLUMNS)
            return retries.agg(F.max("attempt").alias("attempt"))
        proposals = store(_propose_surrogates(entities_to_retry, key, attempt + 1))
        all_candidates = all_candidates.unionByName(proposals)
        candidates_to_check = all_candidates.join(
            proposals, ["kind", "surrogate"], "left_semi"
        )
    raise IntegrityError(
        f"{metrics['rows']} entities have no free surrogate of their kind"
    )


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate_proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            pairs = zip(
                batch["kind"].to_pylist(), batch["value"].to_pylist(), strict=True
            )
            yield [
                (*pair, attempt, generate_surrogate(key, *pair, attempt))
                for pair in pairs
            ]

    return map_batches(
        entities,
        generate_proposals,
        "kind string, value string, attempt int, surrogate string",
    )


def _extract_entities(texts: pa.Array) -> list[list[tuple[str, str]]]:
    return [
        sorted({(mention.kind, mention.value) for mention in find_mentions(text or "")})
        for text in texts.to_pylist()
    ]


def _rewrite_texts(key: bytes, texts: pa.Array, retried: pa.Array) -> list[tuple]:
    rows = []
    for text, retries in zip(texts.to_pylist(), retried.to_pylist(), strict=True):
        attempts = {
            (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
        }
        parts = []
        spans = []
        read_offset = 0
        write_offset = 0
        for start, stop, kind, value in find_mentions(text or ""):
            surrogate = generate_surrogate(
                key, kind, value, attempts.get((kind, value), 0)
            )
            surrogate = match_original_format(text[start:stop], kind, surrogate)
            parts += [text[read_offset:start], surrogate]
            write_offset += start - read_offset + len(surrogate)
            spans.append((kind, write_offset - len(surrogate), write_offset))
            read_offset = stop
        rows.append((text and "".join([*parts, text[read_offset:]]), spans))
    return rows
