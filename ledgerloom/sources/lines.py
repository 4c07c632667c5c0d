"""Lossless parsing of CSV and JSON lines.

Both parsers take a DataFrame with a ``line_text`` column, keep its other columns, and replace the
line with its parsed fields and ``corrupt_record`` (the raw line if malformed, otherwise null).
Files, tables of raw lines and streams all use them, so validation is the same for every source.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_csv,
    from_json,
    lit,
    regexp_replace,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerloom.schemas import text_fields, text_paths

CORRUPT_RECORD = "corrupt_record"
HAS_CONTENT = r"line_text RLIKE r'\S'"

# RFC 4180: a quote inside a quoted field is doubled, and whitespace is part of the value.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Strict RFC 8259: disable the non-standard syntax that Spark allows by default.
_JSON_DIALECT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with anything in the input.
_SENTINEL = f"seal_{uuid4().hex}"

_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_TOKEN = rf'{_JSON_STRING}|[{{}}\[\],:]|[^"{{}}\[\],:]++'

# Each match resumes at the end of the last and skips whole strings, ignoring numbers inside them.
_NEXT_JSON_NUMBER = (
    rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+[-\d]))*+:\s*+)({_JSON_NUMBER})'
)


def parse_csv(
    lines: DataFrame,
    columns: Sequence[str],
    header: str | None = None,
    line_breaks: bool = False,
    empty_text: bool = False,
) -> DataFrame:
    """Parse CSV records into string columns, skipping blank lines and header lines.

    A record is malformed if it has the wrong field count, a misplaced quote or a line break (unless
    quoted and allowed by ``line_breaks``); any fields that could be parsed are still returned.
    Empty fields are null, except that with ``empty_text`` a quoted one is an empty string.
    """
    schema = StructType(text_fields(columns))
    excluded_chars = "" if line_breaks else r"\r\n"
    field_pattern = rf'(?:"(?:[^"{excluded_chars}]++|"")*+"|[^",\r\n]*+)'
    record_pattern = rf"^{field_pattern}(?:,{field_pattern}){{{len(columns) - 1}}}\z"
    # Spark reads an unquoted empty field as nullValue, and a quoted one as an empty string.
    options = CSV_DIALECT | ({"nullValue": _SENTINEL} if empty_text else {})
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    return (
        lines.filter(HAS_CONTENT)
        .filter(col("line_text") != (header or ",".join(columns)))
        .withColumn("_record", from_csv("line_text", schema.toDDL(), options))
        .selectExpr(
            *passthrough_cols,
            "_record.*",
            f"if(line_text RLIKE r'{record_pattern}', NULL, line_text) AS {CORRUPT_RECORD}",
        )
    )


def parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines with an explicit schema, skipping blank lines.

    A line must be exactly one object that matches the schema; otherwise it is malformed and all its
    fields are null. String fields accept any JSON value verbatim, so ``1.50`` stays ``1.50``.

    Spark's JSON readers ignore content after the first value, so each line is parsed as the first
    element of an array, followed by a sentinel. The sentinel is the second element only if the line
    is a single value. Numeric fields are quoted first because ``from_json`` reformats numbers.
    """
    long_cols = [field.name for field in schema if isinstance(field.dataType, LongType)]
    fields = [
        StructField(f.name, StringType()) if f.name in long_cols else f for f in schema
    ]
    records_type = ArrayType(StructType(fields).add(_SENTINEL, "boolean"))
    envelope_schema = StructType().add("records", records_type).add(_SENTINEL, "string")
    quoted = regexp_replace("line_text", _NEXT_JSON_NUMBER, '$1"$2"')
    wrapped = concat(lit('{"records":['), quoted, lit(f',{{"{_SENTINEL}":true}}]}}'))
    parsed = from_json(
        wrapped,
        envelope_schema,
        {**_JSON_DIALECT, "columnNameOfCorruptRecord": _SENTINEL},
    )

    record_sql = "get(_parsed.records, 0)"
    validity_checks = [
        f"_parsed.{_SENTINEL} IS NULL AND get(_parsed.records, 1).{_SENTINEL}",
        *(
            f"isnull({record_sql}.{n}) = isnull(try_cast({record_sql}.{n} AS BIGINT))"
            for n in long_cols
        ),
    ]
    has_container = " OR ".join(
        _is_container(f"_record.{path}") for path in text_paths(schema)
    )
    # A SQL lambda keeps this rare case out of codegen, whose output would be too large for the JIT.
    restored_sql = _let(
        "parsed",
        "_record",
        _preserve_raw_json_sql("parsed", "line_text", records_type.elementType),
    )
    typed_cols = (
        f"bigint(_record.{n}) {n}" if n in long_cols else f"_record.{n}"
        for n in schema.names
    )
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    return (
        lines.filter(HAS_CONTENT)
        # Wrap in a generator so each line is parsed only once, regardless of downstream filters.
        .withColumn("_parsed", explode(array(parsed)))
        .withColumn(
            "_record",
            expr(f"CASE WHEN {' AND '.join(validity_checks)} THEN {record_sql} END"),
        )
        .withColumn("_record", expr(f"if({has_container}, {restored_sql}, _record)"))
        .selectExpr(
            *passthrough_cols,
            *typed_cols,
            f"if(_record IS NULL, line_text, NULL) AS {CORRUPT_RECORD}",
        )
    )


def _preserve_raw_json_sql(parsed_sql: str, raw_sql: str, data_type: DataType) -> str:
    """Build SQL that restores the raw JSON of objects and arrays parsed into string fields."""
    if isinstance(data_type, StringType):
        return f"if({_is_container(raw_sql)}, {raw_sql}, {parsed_sql})"
    if not isinstance(data_type, StructType):
        return parsed_sql
    members_var = f"members_{parsed_sql.count('.')}"
    struct_args = []
    for field in data_type:
        member_sql = f"try_element_at(filter({members_var}, m -> m.name = '{field.name}'), -1).text"
        struct_args += [
            f"'{field.name}'",
            _preserve_raw_json_sql(
                f"{parsed_sql}.{field.name}", member_sql, field.dataType
            ),
        ]
    struct_sql = _let(
        members_var,
        _json_members_sql(raw_sql),
        f"named_struct({', '.join(struct_args)})",
    )
    return f"if({parsed_sql} IS NULL, NULL, {struct_sql})"


def _json_members_sql(raw_sql: str) -> str:
    """Build SQL for the decoded ``name`` and raw ``text`` of each member of a valid JSON object.

    Tracks bracket depth across tokens to find the top-level delimiters, however deeply values nest.
    """
    delimiter_positions_sql = """aggregate(
        tokens,
        struct(0 AS depth, 1 AS place, array_repeat(0, 0) AS cuts),
        (seen, token) -> struct(
            seen.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')) AS depth,
            seen.place + 1 AS place,
            if(
                seen.depth = 0 AND token = '{' OR seen.depth = 1 AND token IN (':', ',', '}'),
                array_append(seen.cuts, seen.place),
                seen.cuts
            ) AS cuts
        ),
        seen -> seen.cuts
    )"""

    def build_segment_sql(index: str) -> str:
        return f"array_join(slice(tokens, cuts[{index}] + 1, cuts[{index} + 1] - cuts[{index}] - 1), '')"

    members_sql = rf"""transform(
        array_repeat(0, int((size(cuts) - 1) DIV 2)),
        (unused, n) -> struct(
            get_json_object('[' || {build_segment_sql("2 * n")} || ']', '$[0]') AS name,
            btrim({build_segment_sql("2 * n + 1")}, ' \t\r\n') AS text
        )
    )"""
    tokens_sql = f"regexp_extract_all({raw_sql}, r'{_JSON_TOKEN}', 0)"
    return _let(
        "tokens", tokens_sql, _let("cuts", delimiter_positions_sql, members_sql)
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_container(value_sql: str) -> str:
    return f"left({value_sql}, 1) IN ('{{', '[')"
