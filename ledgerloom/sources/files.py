"""Read a delivery of CSV or JSON Lines files in a single pass.

Every record includes ``file_name``, ``corrupt_record`` and ``seq_no``, its sequence number in the
delivery. The source may supply sequence numbers. Otherwise they are generated in increasing order,
with gaps, by file name and then by line; for a single small file they equal the line numbers.
"""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    size,
    split,
    translate,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.errors import IntegrityError
from ledgerloom.schemas import SEQ_NO
from ledgerloom.sources.lines import CSV_DIALECT, HAS_CONTENT, parse_csv, parse_json
from ledgerloom.storage.filesystem import FileSystem

# Spark returns URL-encoded file names and paths, which sort differently from the decoded ones.
_URL_DECODE_SQL = "url_decode(replace({}, '+', '%2B'))"
FILE_NAME = _URL_DECODE_SQL.format("_metadata.file_name")

_POSITIONS_PER_FILE = 2**42
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class DeliveryFormat:
    """File format options for a source system."""

    numbered: bool = False
    """Records include their own ``seq_no``."""
    csv_multiline: bool = False
    """Quoted CSV fields may contain line breaks. Each file is then read by a single task."""
    csv_keeps_empty_text: bool = False
    """A quoted empty CSV field is an empty string; only an unquoted one is null."""


def read_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    fmt: DeliveryFormat = DeliveryFormat(),
) -> DataFrame:
    """Read all CSV columns as strings. Files must share a header that includes ``required_cols``."""
    _require_input(spark, path)
    raw_df = (
        _read_multiline_records(spark, path)
        if fmt.csv_multiline
        else spark.read.text(path)
    )
    first_row = raw_df.selectExpr("value AS line_text").filter(HAS_CONTENT).first()
    header = first_row.line_text if first_row else ""
    columns = next(csv.reader(io.StringIO(header)), [])
    expected_cols = [*required_cols, "seq_no"] if fmt.numbered else required_cols
    if missing_cols := [name for name in expected_cols if name not in columns]:
        raise IntegrityError(f"the header of {path} lacks {', '.join(missing_cols)}")

    # Fail on a mismatched header, which would silently map a file's values to the wrong columns.
    line = col("line_text")
    missing_in_line = array_except(
        lit(list(required_cols)), split(translate(line, '"', ""), ",")
    )
    is_header_mismatch = (
        line.contains(required_cols[0])
        & (line != header)
        & (size(missing_in_line) == 0)
    )
    error_message = concat(lit(f"the files of {path} have different headers: "), line)
    lines_df = _lines(raw_df, fmt).withColumn(
        "line_text",
        when(is_header_mismatch, raise_error(error_message)).otherwise(line),
    )
    records_df = parse_csv(
        lines_df, columns, header, fmt.csv_multiline, fmt.csv_keeps_empty_text
    )
    return _assign_seq_no(records_df, fmt)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: DeliveryFormat = DeliveryFormat(),
) -> DataFrame:
    """Read JSON Lines files with an explicit schema, avoiding a schema inference pass."""
    _require_input(spark, path)
    read_schema = StructType([SEQ_NO, *schema]) if fmt.numbered else schema
    return _assign_seq_no(
        parse_json(_lines(spark.read.text(path), fmt), read_schema), fmt
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record, which may span lines, into ``value``.

    Spark's CSV reader is used only to find record boundaries. It exposes the raw text of corrupt
    records, so the schema is chosen to match nothing but a single boolean.
    """
    options = {**CSV_DIALECT, "multiLine": True, "columnNameOfCorruptRecord": "value"}
    records_df = (
        spark.read.options(**options).schema("lone boolean, value string").csv(path)
    )
    return records_df.withColumn("value", expr("coalesce(value, string(lone))"))


def _lines(raw_df: DataFrame, fmt: DeliveryFormat) -> DataFrame:
    """Select ``line_text`` and ``file_name``, plus ``_position`` for unnumbered records.

    The position is the sum of an offset from the file index, the split's starting byte offset and
    the task's row counter. Only a file's last split can share a task, so positions never collide.
    """
    columns = ("value AS line_text", f"{FILE_NAME} AS file_name")
    if fmt.numbered:
        return raw_df.selectExpr(*columns)
    paths = sorted(unquote(urlparse(uri).path) for uri in raw_df.inputFiles())
    file_index_df = raw_df.sparkSession.range(1).select(
        posexplode(split(lit("\0".join(paths)), "\0")).alias("_place", "_path")
    )
    path_sql = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', '')"
    row_index_sql = f"pmod(monotonically_increasing_id(), {_ROWS_PER_TASK})"
    return (
        raw_df.selectExpr(
            *columns,
            f"{_URL_DECODE_SQL.format(path_sql)} AS _path",
            f"_metadata.file_block_start + {row_index_sql} + 1 AS _position",
        )
        .join(file_index_df, "_path", "left")
        .withColumn("_position", expr(f"_place * {_POSITIONS_PER_FILE} + _position"))
        .drop("_path", "_place")
    )


def _assign_seq_no(records_df: DataFrame, fmt: DeliveryFormat) -> DataFrame:
    seq_no = col("seq_no").try_cast("long") if fmt.numbered else col("_position")
    return records_df.withColumn("seq_no", seq_no).drop("_position")


def _require_input(spark: SparkSession, path: str) -> None:
    if not FileSystem(spark, path).glob(path):
        raise FileNotFoundError(f"input not found: {path}")
