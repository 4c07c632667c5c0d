"""Standard-library CSV and JSON line parsers, used as references for the Spark parsers."""

import csv
import json
import re
from collections.abc import Sequence

from pyspark.sql.types import BooleanType, StructType

_DECODER = json.JSONDecoder()
_SEPARATOR = re.compile(r"[\s{:,]*")


def parse_csv_records(lines: list[dict], columns: Sequence[str]) -> list[dict]:
    """Parse non-blank, non-header lines. Invalid quoting or a line break yields no data fields."""
    records = []
    for line in lines:
        text = line["line_text"]
        if not text.strip() or text == ",".join(columns):
            continue
        record = {"seq_no": line["seq_no"], "corrupt_record": text}
        unquoted = re.sub(r'(?<![^,])"(?:[^"]|"")*"(?![^,])', "", text)
        if '"' not in unquoted and not set(text) & set("\r\n"):
            values = [value or None for value in next(csv.reader([text]))]
            record |= zip(columns, values + [None] * len(columns), strict=False)
            if len(values) == len(columns):
                record["corrupt_record"] = None
        records.append(record)
    return records


def parse_json_records(lines: list[dict], schema: StructType) -> list[dict]:
    """Parse each non-blank line into a record. Malformed lines yield null data fields."""
    records = []
    for line in lines:
        if not (text := line["line_text"]).strip():
            continue
        try:
            json.loads(text, parse_constant=int)
            fields, corrupt_record = _parse_json_object(text, schema), None
        except ValueError:
            fields, corrupt_record = dict.fromkeys(schema.names), text
        records.append(
            {"seq_no": line["seq_no"], **fields, "corrupt_record": corrupt_record}
        )
    return records


def _parse_json_object(text: str, schema: StructType) -> dict:
    if not isinstance(json.loads(text), dict):
        raise ValueError("not an object")
    raw_fields, fields = _extract_raw_fields(text), {}
    for field in schema:
        value = json.loads(raw_fields.get(field.name, "null"))
        if value is None:
            fields[field.name] = None
        elif isinstance(field.dataType, StructType):
            fields[field.name] = _parse_json_object(
                raw_fields[field.name], field.dataType
            )
        elif isinstance(field.dataType, BooleanType):
            if not isinstance(value, bool):
                raise ValueError("not a boolean")
            fields[field.name] = value
        else:
            fields[field.name] = (
                value if isinstance(value, str) else raw_fields[field.name]
            )
    return fields


def _extract_raw_fields(text: str) -> dict[str, str]:
    raw_fields = {}
    offset = _SEPARATOR.match(text).end()
    while text[offset] != "}":
        name, offset = _DECODER.raw_decode(text, offset)
        start = re.compile(r"\s*:\s*").match(text, offset).end()
        _, end = _DECODER.raw_decode(text, start)
        raw_fields[name], offset = text[start:end], _SEPARATOR.match(text, end).end()
    return raw_fields
