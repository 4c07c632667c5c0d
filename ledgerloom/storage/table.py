"""A versioned Parquet table with atomic commits.

An in-place Parquet overwrite exposes partial data and can't read from its own target. Instead, each
write goes to a new folder under ``data/`` and is committed by a manifest under ``_versions/`` that
lists the table's folders. A failed write leaves no manifest, so no cleanup is needed before a
rerun. Concurrent writers are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.types import StructField, StructType

from ledgerloom.errors import IntegrityError
from ledgerloom.session import is_local, session_settings
from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.parquet import Metrics, write_with_metrics

log = logging.getLogger(__name__)

# A struct column that is null for accepted rows. See ``on_rejected`` below.
REJECTED = "rejected"

# Spark's folder name for a null partition value.
NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"

Handler = Callable[[DataFrame], object]

_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1
}
_driver_listing_lock = Lock()

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"

_SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


class Step(NamedTuple):
    """Idempotency key for a unit of work, such as a micro-batch. Committed only once per table."""

    writer: str
    number: int


class Folder(NamedTuple):
    """The Parquet files from one write to one partition; ``path`` is relative to the table root."""

    path: str
    partition: str
    row_bound: int

    @property
    def write(self) -> str:
        """ID of the write that created this folder, prefixed with the version number."""
        return self.path.split("/")[1].removeprefix("write=")


@dataclass(frozen=True)
class Version:
    """Table metadata as of one commit. Version 0 means the table has not been written yet."""

    number: int = 0
    base: int = 0
    """The version that last replaced the whole table."""
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[Folder] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    @property
    def row_bound(self) -> int:
        """Upper bound on the table's row count."""
        return sum({folder.write: folder.row_bound for folder in self.folders}.values())


class Table:
    """A versioned Parquet table stored at ``path``.

    ``partition_by`` gives each row a short, plain partition value (its ``label``) and is fixed by
    the first write. If it is a column, such as a date, filters on it get partition pruning. It may
    also be a SQL expression, such as a key's hash bucket. Partitions can be read or replaced
    individually.

    Every write returns its row count (``rows``) and any SQL aggregates passed as extra keyword
    arguments. Writes also accept:

    - ``step``: recorded with the commit. Adding an already committed step is a no-op.
    - ``on_rejected``: the input must have a ``rejected`` column. Where it is non-null, its fields
      go to this callback instead of the table, so one pass writes both a table and its quarantine.
    - ``arranged``: the input is already clustered by partition, so the shuffle is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._latest = Version(partition_by=partition_by)

    @property
    def partition_by(self) -> str | None:
        return self.latest().partition_by

    @property
    def label(self) -> str:
        """SQL expression for a row's partition value as a string."""
        return f"coalesce(string({self.partition_by or 'NULL'}), '{NULL_LABEL}')"

    def labels_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return set(rows.agg(expr(f"collect_set({self.label})")).first()[0])

    def latest(self) -> Version:
        """Return the current version, using exponential search to avoid listing a long history."""
        cached_number, stride = self._latest.number, 1
        while self._has_version(cached_number + stride):
            stride *= 2
        if stride > 1:
            candidates = range(cached_number + 1, cached_number + stride)
            newer_count = bisect_left(
                candidates, True, key=lambda number: not self._has_version(number)
            )
            self._latest = self.version(cached_number + newer_count)
        return self._latest

    def version(self, number: int) -> Version:
        """Load the manifest for the given version number."""
        if not self._has_version(number):
            raise FileNotFoundError(f"table {self.path} has no version {number}")
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        return Version(
            **{**manifest, "folders": [Folder(*entry) for entry in manifest["folders"]]}
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version. Raise if the path holds other data."""
        if self.latest().number:
            return True
        names = {path.rsplit("/", 1)[1] for path in self._files.glob(f"{self.path}/*")}
        if names - {"data", "_versions"} or self._files.glob(
            f"{self.path}/_versions/*.json"
        ):
            raise IntegrityError(
                f"{self.path} is not empty, but holds no readable table"
            )
        return False

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect the result."""
        snapshot = self._published(version)
        return self._scan(snapshot.schema, snapshot.folders)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of the current version."""
        current = self._published()
        folders = [
            folder for folder in current.folders if folder.partition in partitions
        ]
        return self._scan(current.schema, folders)

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        current = self._published()
        folders = [
            folder
            for folder in current.folders
            if folder.write.startswith(f"{current.number:08d}-")
        ]
        return self._scan(current.schema, folders)

    def stale_folders(self, versions_to_keep: int) -> list[str]:
        """List data folders from old versions and failed writes that no retained version uses.

        Nothing is deleted, since only the table's owner knows whether they still have readers.
        """
        if versions_to_keep < 1:
            raise ValueError("the current version must be kept")
        latest_number = self.latest().number
        retained_versions = (
            self.version(number)
            for number in range(latest_number, 0, -1)[:versions_to_keep]
        )
        referenced_paths = {
            folder.path for version in retained_versions for folder in version.folders
        }
        ancestor_paths = {
            str(parent)
            for path in referenced_paths
            for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for path in self._files.glob(f"{self.path}/{folder}/*=*"):
                rel_path = f"{folder}/{path.rsplit('/', 1)[1]}"
                if rel_path in ancestor_paths:
                    yield from find_unreferenced(rel_path)
                elif (
                    rel_path not in referenced_paths
                    and rel_path < f"data/write={latest_number + 1:08d}"
                ):
                    yield path

        return list(find_unreferenced("data"))

    def last_step(self, writer: str) -> Step | None:
        """Return the latest step committed by ``writer``, if any."""
        steps = self.latest().steps
        return Step(writer, steps[writer]) if writer in steps else None

    def has_taken(self, step: Step) -> bool:
        """Return whether ``step`` is already committed, e.g. on retry after a post-commit crash."""
        last_committed = self.latest().steps.get(step.writer)
        if last_committed is not None and step.number < last_committed:
            raise IntegrityError(
                f"{self.path} has taken {step.writer} {last_committed} and is now offered {step.number}: "
                "the writer has lost its progress"
            )
        return step.number == last_committed

    def replace(
        self,
        rows: DataFrame,
        step: Step | None = None,
        on_rejected: Handler | None = None,
        check: Handler | None = None,
        arranged: bool = False,
        **metric_exprs: str,
    ) -> Metrics:
        """Overwrite the table. ``check`` gets the written rows and can raise to abort the commit."""
        return self._write(
            rows, None, step, on_rejected, check, arranged, **metric_exprs
        )

    def append(
        self,
        rows: DataFrame,
        step: Step | None = None,
        on_rejected: Handler | None = None,
        arranged: bool = False,
        **metric_exprs: str,
    ) -> Metrics:
        """Append rows, creating the table if it does not exist."""
        retained_folders = self.latest().folders
        return self._write(
            rows, retained_folders, step, on_rejected, arranged=arranged, **metric_exprs
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        step: Step | None = None,
        on_rejected: Handler | None = None,
        arranged: bool = False,
    ) -> Metrics:
        """Drop the given partitions and add ``rows``, leaving all other files unchanged."""
        retained_folders = [
            folder
            for folder in self.latest().folders
            if folder.partition not in partitions
        ]
        return self._write(rows, retained_folders, step, on_rejected, arranged=arranged)

    def rewrite(self, rows: DataFrame, step: Step | None = None) -> Metrics:
        """Overwrite all rows, preserving the table's base version and committed steps."""
        return self._write(rows, [], step)

    def _write(
        self,
        rows: DataFrame,
        retained_folders: list[Folder] | None,
        step: Step | None = None,
        on_rejected: Handler | None = None,
        check: Handler | None = None,
        arranged: bool = False,
        **metric_exprs: str,
    ) -> Metrics:
        """Commit ``rows`` plus ``retained_folders``. Passing None also resets committed steps."""
        if step and retained_folders is not None and self.has_taken(step):
            log.info("%s: already has %s %d", self.path, *step)
            return {}
        previous = self.latest()
        number = previous.number + 1
        target = f"data/write={number:08d}-{uuid4().hex[:8]}"
        new_folders, metrics = self._write_folders(
            rows, target, on_rejected, arranged, metric_exprs
        )
        schema = (rows.drop(REJECTED) if on_rejected else rows).schema.jsonValue()
        if retained_folders:
            schema = self._widened(previous.schema, schema)
        if check:
            check(self._scan(schema, new_folders))
        steps = ({} if retained_folders is None else previous.steps) | dict(
            [step] if step else []
        )
        base = number if retained_folders is None else previous.base
        folders = (retained_folders or []) + new_folders
        self._publish(
            Version(number, base, schema, previous.partition_by, folders, steps)
        )
        log.info("%s: published version %d, %s", self.path, number, metrics)
        return metrics

    def _write_folders(
        self,
        rows: DataFrame,
        target: str,
        on_rejected: Handler | None,
        arranged: bool,
        metric_exprs: dict[str, str],
    ) -> tuple[list[Folder], Metrics]:
        """Write the data files. Rejected rows are staged, passed to ``on_rejected`` and deleted."""
        folder = f"{self.path}/{target}"
        partition_by = self._latest.partition_by
        output_df, partition_cols = rows, []
        if on_rejected or partition_by:
            output_df = rows.withColumn(
                "accepted", isnull(REJECTED) if on_rejected else lit(True)
            )
            target, partition_cols = f"{target}/accepted=true", ["accepted"]
        if partition_by:
            partition_cols.append(
                partition_by if partition_by in rows.columns else "part"
            )
            output_df = output_df.withColumn(
                partition_cols[-1], expr(f"if(accepted, {partition_by}, NULL)")
            )
        if partition_by and not arranged:
            # Rebalance to avoid one file per task per partition. Spark splits large partitions.
            output_df = output_df.hint("rebalance", partition_cols[-1])
        if on_rejected:
            metric_exprs = {
                "rows": "count_if(accepted)",
                REJECTED: f"count({REJECTED})",
            } | metric_exprs
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        with (
            _use_small_splits(self.spark)
            if partition_by and arranged
            else nullcontext()
        ):
            metrics = write_with_metrics(
                output_df, folder, partition_cols, codec, **metric_exprs
            )
        if on_rejected:
            rejected_paths = self._files.glob(
                f"{folder}/accepted=false{'/*=*' if partition_by else ''}"
            )
            on_rejected(
                self.spark.read.schema(rows.schema)
                .parquet(*rejected_paths)
                .select(f"{REJECTED}.*")
            )
            self._files.remove(f"{folder}/accepted=false")
        row_count = metrics["rows"]
        if not partition_by:
            return [Folder(target, NULL_LABEL, row_count)] if row_count else [], metrics
        names = (
            path.rsplit("/", 1)[1]
            for path in self._files.glob(f"{self.path}/{target}/*=*")
        )
        return [
            Folder(f"{target}/{name}", name.split("=")[1], row_count) for name in names
        ], metrics

    def _widened(self, existing_schema: dict, new_schema: dict) -> dict:
        """Merge the schemas, appending new columns. Files that lack a column read it as null."""
        column_types = {
            column.name: column.dataType
            for column in StructType.fromJson(existing_schema)
        }
        for new_field in StructType.fromJson(new_schema):
            existing_type = column_types.setdefault(
                new_field.name, new_field.dataType
            ).simpleString()
            if existing_type != new_field.dataType.simpleString():
                raise IntegrityError(
                    f"{self.path} holds {new_field.name} as {existing_type}; it can't change"
                )
        return StructType(
            [StructField(*column) for column in column_types.items()]
        ).jsonValue()

    def _publish(self, version: Version) -> None:
        temp_path = f"{self.path}/_versions/{uuid4().hex}.pending"
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        self._files.move(temp_path, self._version_file(version.number))
        self._latest = version

    def _published(self, number: int | None = None) -> Version:
        if not self.exists():
            raise FileNotFoundError(f"table not found: {self.path}")
        return self._latest if number is None else self.version(number)

    def _scan(self, schema_json: dict, folders: list[Folder]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder.path}" for folder in folders]
        if paths and self._latest.partition_by in schema.names:
            reader = reader.option("basePath", f"{self.path}/data")
        with _use_driver_listing(self.spark):
            df = reader.parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _has_version(self, number: int) -> bool:
        return self._files.exists(self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read a Ledgerloom table at the current or given version."""
    return Table(spark, path).read(version)


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Default to small input splits: write tasks sort by partition and would spill on full ones."""
    defaults = {
        key: value
        for key, value in _SMALL_SPLITS_CONF.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, defaults):
        yield


@contextmanager
def _use_driver_listing(spark: SparkSession) -> Iterator[None]:
    """List files on the driver in local mode, which is faster than launching a task per folder."""
    if not is_local(spark):
        yield
        return
    with _driver_listing_lock, session_settings(spark, _DRIVER_LISTING_CONF):
        yield
