"""Track the source files a stream has read and split micro-batches into resumable chunks."""

import json
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ledgerloom.storage.filesystem import FileSystem


class SourceFile(NamedTuple):
    """A file in the stream's input directory."""

    name: str
    modified_millis: int


class Checkpoint:
    """A Structured Streaming checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystem(spark, path)

    def files_of(self, batch_id: int) -> list[SourceFile]:
        """Return a micro-batch's source files, including empty ones, sorted by name."""
        start_offset = self._last_listing(batch_id - 1) + 1 if batch_id else 0
        source_files = []
        for log_offset in range(start_offset, self._last_listing(batch_id) + 1):
            log_path = f"{self.path}/sources/0/{log_offset}"
            entries = self._entries(
                log_path if self._files.exists(log_path) else f"{log_path}.compact"
            )
            source_files += [
                SourceFile(
                    unquote(entry["path"].rpartition("/")[2]), entry["timestamp"]
                )
                for entry in entries
                if entry["batchId"] == log_offset
            ]
        return sorted(source_files)

    def portions(
        self, batch_id: int, num_files: int, chunk_size: int | None
    ) -> Iterator[slice]:
        """Split a micro-batch's files into chunks, writing a start marker before yielding each.

        After a crash, resume with the exact in-progress chunk, even if ``chunk_size`` has changed.
        """
        marker_dir = f"{self.path}/portions/{batch_id}"
        markers = self._files.glob(f"{marker_dir}/*.begun")
        start, stop = 0, 0
        if markers:
            start, stop = map(
                int, markers[-1].rpartition("/")[2].removesuffix(".begun").split("-")
            )
            yield slice(start, stop)
        while stop < num_files:
            start = stop
            stop = min(stop + (chunk_size or num_files), num_files)
            self._files.write_text(f"{marker_dir}/{start:08d}-{stop:08d}.begun", "")
            yield slice(start, stop)

    def _last_listing(self, batch_id: int) -> int:
        return self._entries(f"{self.path}/offsets/{batch_id}")[-1]["logOffset"]

    def _entries(self, log_path: str) -> list[dict]:
        """Parse the JSON entries of a Spark metadata log, skipping the version header line."""
        return [
            json.loads(line)
            for line in self._files.read_text(log_path).split("\n")[1:]
            if line
        ]
