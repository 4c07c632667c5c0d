"""Lossless export of archived feeds to files for reprocessing."""

from pyspark.sql import DataFrame

from ledgerloom.sources.files import DeliveryFormat
from ledgerloom.sources.lines import CSV_DIALECT

# Read exported files with this format for a lossless round trip.
EXPORT_FORMAT = DeliveryFormat(
    numbered=True, csv_multiline=True, csv_keeps_empty_text=True
)

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Gzip files are not splittable, so each is read by a single task.
_RECORDS_PER_COMPRESSED_FILE = 500_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    df.write.options(**CSV_DIALECT, header=True).csv(path)


def export_compressed_json_lines(df: DataFrame, path: str) -> None:
    """Write gzipped JSON Lines files to a new directory, each small enough for one task."""
    writer = df.write.option("maxRecordsPerFile", _RECORDS_PER_COMPRESSED_FILE)
    writer.json(path, compression="gzip", timestampFormat=_TIMESTAMP_FORMAT)


def export_json_lines(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write JSON Lines files to a new directory."""
    df.write.partitionBy(*partition_by).json(path, timestampFormat=_TIMESTAMP_FORMAT)
