"""Stream JSON Lines files into any number of tables with exactly-once semantics.

Spark's checkpoint tracks the files already read, and its state store tracks the records already
seen. Spark selects pending files by modification time, so the stream reads all of them and this
module processes them in name order, in chunks if the settings limit the batch size.

Every micro-batch is written once to scratch space, along with its redelivered keys, and then passed
to each :class:`Sink`. A sink's tables record the step with each write, so a step retried after a
crash only changes the tables that had not yet committed it.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.config import StreamSettings
from ledgerloom.errors import ConfigError
from ledgerloom.operators import dedup
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import scan_groups, sum_before
from ledgerloom.plans.shaping import cast_transactions
from ledgerloom.session import is_local, get_parallelism, session_settings
from ledgerloom.sources.files import FILE_NAME
from ledgerloom.sources.lines import CORRUPT_RECORD, parse_json
from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.parquet import Metrics, run_concurrently, write_with_metrics
from ledgerloom.storage.scratch import (
    is_in_checkpoint_folder,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from ledgerloom.storage.table import Step, Table
from ledgerloom.streaming.copies import (
    copy_key,
    explode_dedup_keys,
    detect_redelivered_keys,
)
from ledgerloom.streaming.progress import Checkpoint, SourceFile

log = logging.getLogger(__name__)

FILE_SUFFIX = ".jsonl"
TRANSACTION_ID_COLUMNS = ("transaction_id",)
MICRO_BATCH = "micro-batch"

_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Records without a seq_no are assigned one from a range of this size per micro-batch.
_POSITIONS_PER_BATCH = 2**36

# A step number combines Spark's batch ID with the index of the step's first file in that batch.
_STEPS_PER_BATCH = 10**8

# Serialize stream startup so that no stream picks up another's session config.
_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A batch of source files and their raw, well-formed records, including duplicates."""

    step: Step
    files: Sequence[SourceFile]
    records: DataFrame
    row_bound: int
    resent: DataFrame | None = None
    """The ``copy_key`` of each record seen in an earlier micro-batch, or None if there are none."""

    def first_copies(
        self, id_columns: Sequence[str] = TRANSACTION_ID_COLUMNS
    ) -> DataFrame:
        """Return the records deduplicated within this micro-batch and against all earlier ones."""
        return dedup.first_copies(self._unseen(id_columns), *id_columns)

    def later_copies(
        self, id_columns: Sequence[str] = TRANSACTION_ID_COLUMNS
    ) -> DataFrame:
        """Return the duplicates that :meth:`first_copies` drops."""
        duplicates_df = dedup.get_dropped_duplicates(
            self._unseen(id_columns), *id_columns
        ).drop("kept_seq_no")
        if self.resent is None:
            return duplicates_df
        return duplicates_df.unionByName(self._against_resent(id_columns, "left_semi"))

    def transactions(
        self, id_columns: Sequence[str] = TRANSACTION_ID_COLUMNS
    ) -> DataFrame:
        """Return the deduplicated records cast to typed transactions."""
        return cast_transactions(self.first_copies(id_columns))

    def _unseen(self, id_columns: Sequence[str]) -> DataFrame:
        return (
            self.records
            if self.resent is None
            else self._against_resent(id_columns, "left_anti")
        )

    def _against_resent(self, id_columns: Sequence[str], how: str) -> DataFrame:
        keyed_df = self.records.withColumn("copy_key", copy_key(id_columns))
        return lookup_join(keyed_df, self.resent, ["copy_key"], how).drop("copy_key")


class Sink:
    """Updates tables from a stream's micro-batches, independently of other sinks."""

    ids: tuple[str, ...] | None = TRANSACTION_ID_COLUMNS
    """Deduplication key columns that the stream must track in state, or None if not needed."""

    def open(self) -> None:
        """Prepare the tables. Called every time the stream starts."""

    def refresh(self) -> None:
        """Pick up changes in upstream tables. Called between micro-batches and while idle."""

    def apply(self, batch: MicroBatch) -> None:
        """Process a micro-batch. Implementations must pass its ``step`` with every write."""
        raise NotImplementedError


class SequentialSink(Sink):
    """Applies each micro-batch, in order, to sinks that depend on one another."""

    def __init__(self, *sinks: Sink):
        self.sinks = sinks
        (self.ids,) = {sink.ids for sink in sinks}

    def open(self) -> None:
        for sink in self.sinks:
            sink.open()

    def refresh(self) -> None:
        for sink in self.sinks:
            sink.refresh()

    def apply(self, batch: MicroBatch) -> None:
        for sink in self.sinks:
            sink.apply(batch)


class Stream:
    """A stream and its sinks. The checkpoint is stored with the tables to keep them in sync."""

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        sinks: Sequence[Sink],
        schema: StructType = schemas.EVENT,
    ):
        self.spark = spark
        self.settings = settings
        self.sinks = sinks
        self.schema = schema
        self._options = _stream_options(spark, settings)
        self._id_sets = sorted({sink.ids for sink in sinks if sink.ids})
        self._checkpoint = Checkpoint(spark, f"{settings.stream_gold_path}/_checkpoint")
        self._malformed = Table(spark, f"{settings.stream_gold_path}/malformed_lines")
        self._writing = Lock()

    def run(self) -> None:
        """Run the stream from its checkpoint until the configured stop condition is met."""
        query = self.start()
        try:
            self._watch(query)
        finally:
            query.stop()
        self._refresh()

    def start(self) -> StreamingQuery:
        """Start the streaming query in the background."""
        for sink in self.sinks:
            sink.open()
        self._refresh()
        records_df = read_record_stream(
            self.spark, self.settings.stream_input_path, self.schema
        )
        stream_df = records_df.selectExpr(
            "struct(*) AS record", "string(NULL) AS copy_key"
        )
        if self._id_sets:
            redelivered_df = detect_redelivered_keys(
                records_df.filter(f"{CORRUPT_RECORD} IS NULL"), self._id_sets
            )
            stream_df = stream_df.unionByName(redelivered_df, allowMissingColumns=True)
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._take)
        if self.settings.stop_when == "caught_up":
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.settings.poll_interval_seconds} seconds"
            )
        # A query copies the session config at startup, so the overrides can be temporary.
        with _start_lock, session_settings(self.spark, self._options):
            return writer.start(checkpointLocation=self._checkpoint.path)

    def _watch(self, query: StreamingQuery) -> None:
        """Block until the query terminates or, in ``quiet`` mode, exceeds the idle timeout."""
        idle_timeout_seconds = self.settings.quiesce_timeout_seconds
        idle_since, last_offset = time.monotonic(), None
        while not query.awaitTermination(
            min(self.settings.poll_interval_seconds, 1) or 1
        ):
            self._refresh()
            progress = query.lastProgress
            offset = progress.sources[0].endOffset if progress else None
            if not progress or offset != last_offset or query.status["isDataAvailable"]:
                idle_since, last_offset = time.monotonic(), offset
            idle_seconds = time.monotonic() - idle_since
            if (
                self.settings.stop_when == "quiet"
                and idle_seconds > idle_timeout_seconds
            ):
                log.info("no new files for %s seconds", idle_timeout_seconds)
                return

    def _refresh(self) -> None:
        with self._writing, scratch_scope(self.spark):
            for sink in self.sinks:
                sink.refresh()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refresh()
        with self._writing, scratch_scope(self.spark):
            for batch in self._portions(batch_id, *self._land(batch_df, batch_id)):
                log.info("micro-batch %d: %d files", batch_id, len(batch.files))
                run_concurrently(
                    self.spark, *(partial(sink.apply, batch) for sink in self.sinks)
                )

    def _land(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, Metrics]:
        """Materialize a micro-batch once and quarantine its malformed lines.

        Reading it back in the caller's session also restores adaptive query execution, which Spark
        disables in stateful streams and which the sinks need to handle skewed keys.
        """
        scratch_path = new_scratch_path(self.spark, "batch")
        indexed_df = batch_df.withColumn("_row", monotonically_increasing_id())
        metrics = write_with_metrics(
            indexed_df,
            scratch_path,
            lines="count(record)",
            malformed=f"count(record.{CORRUPT_RECORD})",
            numbered="count(record.seq_no)",
            resent="count(copy_key)",
        )
        materialized_df = self.spark.read.schema(indexed_df.schema).parquet(
            scratch_path
        )
        lines_df = materialized_df.filter("record IS NOT NULL").select(
            "record.*", "_row"
        )
        if metrics["numbered"] < metrics["lines"]:
            seq_no = expr(
                f"coalesce(seq_no, {batch_id * _POSITIONS_PER_BATCH} + _number)"
            )
            lines_df = _number_lines(lines_df).withColumn("seq_no", seq_no)
        if metrics["malformed"]:
            malformed_df = lines_df.filter(f"{CORRUPT_RECORD} IS NOT NULL")
            quarantine_df = malformed_df.select(
                "source_file", "received_at", CORRUPT_RECORD
            )
            self._malformed.append(quarantine_df, Step(MICRO_BATCH, batch_id))
        valid_df = lines_df.filter(f"{CORRUPT_RECORD} IS NULL")
        redelivered_df = materialized_df.select("copy_key").dropna()
        return (
            valid_df.drop(CORRUPT_RECORD, "_split", "_row", "_number"),
            redelivered_df,
            metrics,
        )

    def _portions(
        self,
        batch_id: int,
        records_df: DataFrame,
        redelivered_df: DataFrame,
        metrics: Metrics,
    ) -> Iterator[MicroBatch]:
        source_files = self._checkpoint.files_of(batch_id)
        chunk_size = self.settings.max_files_per_batch
        cross_file_keys_df = None
        for chunk in self._checkpoint.portions(batch_id, len(source_files), chunk_size):
            chunk_files = source_files[chunk]
            seen_keys_df = redelivered_df if metrics["resent"] else None
            if chunk.start and self._id_sets:
                cross_file_keys_df = cross_file_keys_df or self._copies_across_files(
                    records_df
                )
                earlier_keys_df = cross_file_keys_df.filter(
                    col("first_file") < chunk_files[0].name
                )
                seen_keys_df = redelivered_df.union(earlier_keys_df.select("copy_key"))
            chunk_df = records_df.filter(
                col("source_file").between(chunk_files[0].name, chunk_files[-1].name)
            )
            step = Step(MICRO_BATCH, batch_id * _STEPS_PER_BATCH + chunk.start)
            yield MicroBatch(
                step, chunk_files, chunk_df, metrics["lines"], seen_keys_df
            )

    def _copies_across_files(self, records_df: DataFrame) -> DataFrame:
        """Return the ``first_file`` of each key that appears in multiple files of a micro-batch."""
        return materialize(
            records_df.select(explode_dedup_keys(self._id_sets), "source_file")
            .groupBy("copy_key")
            .agg(
                F.min("source_file").alias("first_file"),
                F.max("source_file").alias("last_file"),
            )
            .filter("first_file < last_file")
        )


def run_stream(
    spark: SparkSession,
    settings: StreamSettings,
    sinks: Sequence[Sink],
    schema: StructType = schemas.EVENT,
) -> None:
    """Run a stream from its checkpoint until the configured stop condition is met."""
    Stream(spark, settings, sinks, schema).run()


def read_record_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read a directory's ``.jsonl`` files as a streaming DataFrame.

    Missing ``file_name`` and ``landed_at`` values are filled from the source file's metadata.
    """
    # By default Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        pathGlobFilter=f"*{FILE_SUFFIX}", maxFileAge="36500d"
    )
    lines_df = reader.text(input_dir).selectExpr(
        "value AS line_text",
        f"{FILE_NAME} AS source_file",
        "_metadata.file_modification_time AS received_at",
        f"struct({FILE_NAME} AS name, _metadata.file_block_start) AS _split",
    )
    file_defaults = {
        "file_name": f"left(source_file, length(source_file) - {len(FILE_SUFFIX)})",
        "landed_at": "received_at",
    }
    filled_columns = {
        name: coalesce(name, expr(file_defaults[name]))
        for name in file_defaults.keys() & schema.names
    }
    return parse_json(lines_df, schema).withColumns(filled_columns)


def _stream_options(spark: SparkSession, settings: StreamSettings) -> dict[str, str]:
    """Build the stream's Spark config. Values set on the session override the defaults."""
    defaults, gold_path = _STREAM_DEFAULTS, settings.stream_gold_path
    if FileSystem(spark, gold_path).qualified(gold_path).startswith("file:"):
        if not is_local(spark) and not is_in_checkpoint_folder(spark, gold_path):
            raise ConfigError(
                f"{gold_path} is on one machine; a stream needs storage that all share, "
                "such as a folder under spark.checkpoint.dir"
            )
        defaults = defaults | _LOCAL_DISK_DEFAULTS
    options = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    options["spark.sql.shuffle.partitions"] = str(
        settings.state_partitions or get_parallelism(spark)
    )
    return options


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``_number`` column, ordered by file name and then position in the file.

    Requires ``_split`` and a ``_row`` counter that is consecutive within each split. Only one row
    per split is sorted; each line then adds its split's offset.
    """
    splits_df = lines_df.groupBy("_split").agg(
        expr("min(_row) AS first"), expr("count(*) AS size")
    )
    offsets_df = scan_groups(splits_df, [], ["_split"], before=sum_before("size"))
    offsets_df = materialize(
        offsets_df.selectExpr("_split", "before - first + 1 AS _offset")
    )
    return lines_df.join(offsets_df, "_split").selectExpr(
        "* EXCEPT (_offset)", "_offset + _row _number"
    )
