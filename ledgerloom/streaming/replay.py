"""Replay an archived feed through a stream to rebuild the stream's tables from history."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ledgerloom.config import StreamSettings
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import scan_groups, sum_before
from ledgerloom.session import get_parallelism
from ledgerloom.sources.export import export_json_lines
from ledgerloom.sources.feeds import read_feed
from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.scratch import resolve_output_folder
from ledgerloom.streaming.runner import FILE_SUFFIX, MicroBatch, Sink, Stream

# Session config key for the number of micro-batches in a replay. It does not affect results.
BATCHES_SETTING = "spark.ledgerloom.replayBatches"
DEFAULT_BATCHES = 3

# Every state partition commits files in every micro-batch, so use fewer for small feeds.
_FEED_BYTES_PER_STATE_PARTITION = 8 * 2**20


@dataclass
class Replay:
    """Manages a replay's inbox and tables in a new directory, in scratch space by default."""

    spark: SparkSession
    out_dir: str | None = None
    batches: int = field(init=False)
    _feed_bytes: int = field(default=0, init=False)
    _delivered: int = field(default=0, init=False)

    def __post_init__(self) -> None:
        self.out_dir = resolve_output_folder(self.spark, self.out_dir)
        self.batches = int(self.spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))
        self.inbox = f"{self.out_dir}/inbox"
        self.staging = f"{self.out_dir}/staging"
        self.tables = f"{self.out_dir}/stream_gold"
        self.files = FileSystem(self.spark, self.out_dir)
        if self.files.exists(self.inbox):
            raise FileExistsError(
                f"{self.inbox} holds an earlier replay; choose a new folder"
            )
        self.files.make_folder(self.inbox)

    def run(
        self,
        data_dir: str,
        *sinks: Sink,
        feed: str = "stream_events",
        order_by: Sequence[str] = ("seq_no",),
    ) -> None:
        """Stream an entire feed into the sinks."""
        records_df = read_feed(self.spark, data_dir, feed)
        first_batch, *remaining_batches = self.waves(self.stage(records_df, order_by))
        self.deliver(first_batch)
        settings = replace(self.settings(), stop_when="never", poll_interval_seconds=0)
        query = Stream(
            self.spark,
            settings,
            [*sinks, _ReplayFeeder(self, remaining_batches)],
            records_df.schema,
        ).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def stage(
        self, records_df: DataFrame, order_by: Sequence[str] = ("seq_no",)
    ) -> list[str]:
        """Stage the records range-partitioned by ``order_by`` and return the paths in order."""
        num_partitions = self.batches * math.ceil(
            get_parallelism(self.spark) / self.batches
        )
        # The ID is only a tiebreaker, so a heavily duplicated record can span partitions.
        self._export(
            records_df.repartitionByRange(
                num_partitions, *order_by, monotonically_increasing_id()
            )
        )
        staged_paths = self.files.glob(f"{self.staging}/part-*")
        return sorted(
            staged_paths, key=lambda path: int(path.rsplit("/", 1)[1].split("-")[1])
        )

    def stage_by_file(self, records_df: DataFrame) -> list[list[str]]:
        """Stage one file per ``file_name`` and return the paths for each, in name order.

        A file too large for one task is written in parts, which must be delivered together.
        """
        file_names_df = records_df.select("file_name").distinct()
        file_index_df = scan_groups(
            file_names_df, [], ["file_name"], place=sum_before("1")
        )
        indexed_df = lookup_join(records_df, file_index_df, ["file_name"])
        self._export(indexed_df.hint("rebalance", "place"), "place")
        partition_dirs = self.files.glob(f"{self.staging}/place=*")
        partition_dirs.sort(key=lambda path: int(path.rsplit("=", 1)[1]))
        return [
            self.files.glob(f"{partition_dir}/part-*")
            for partition_dir in partition_dirs
        ]

    def waves(self, staged_paths: Sequence[str]) -> list[Sequence[str]]:
        """Split the staged files into consecutive groups, one per micro-batch."""
        batch_size = math.ceil(len(staged_paths) / self.batches)
        return [
            staged_paths[start : start + batch_size]
            for start in range(0, len(staged_paths), batch_size)
        ]

    def deliver(self, staged_paths: Sequence[str]) -> None:
        """Move files to the inbox, numbering them sequentially to preserve their order."""
        for path in staged_paths:
            self.files.move(path, f"{self.inbox}/{self._delivered:08d}{FILE_SUFFIX}")
            self._delivered += 1

    def settings(self, staged_paths: Sequence[str] = ()) -> StreamSettings:
        """Build settings that spread the files over the micro-batches; no limit if none given."""
        target_partitions = (
            math.ceil(self._feed_bytes / _FEED_BYTES_PER_STATE_PARTITION) or 1
        )
        return StreamSettings(
            stream_input_path=self.inbox,
            stream_gold_path=self.tables,
            max_files_per_batch=math.ceil(len(staged_paths) / self.batches) or None,
            state_partitions=min(target_partitions, get_parallelism(self.spark)),
        )

    def _export(self, records_df: DataFrame, *partition_by: str) -> None:
        export_json_lines(records_df, self.staging, *partition_by)
        self._feed_bytes = self.files.size(self.staging)


class _ReplayFeeder(Sink):
    """Delivers the next batch of replay files while the stream processes the current one."""

    ids = None

    def __init__(self, replay: Replay, file_batches: list[Sequence[str]]):
        self.replay = replay
        self.waves = iter(file_batches)

    def apply(self, batch: MicroBatch) -> None:
        self.replay.deliver(next(self.waves, ()))
