"""Helpers for running NumPy code on Arrow batches in Spark tasks, a few MB of text at a time.

A worker function can return anything convertible to an Arrow array. For structs or whole rows,
return a list of tuples or a dict of columns.

Spark's default batch size suits short rows. Batches of documents can use hundreds of megabytes of
off-heap executor memory, so these helpers lower the batch size unless the session already sets it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., Any], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""
    spark_type, arrow_type = _prepare_udf(SparkSession.active(), return_type)

    def process_texts(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[chunk] for column in columns]
            for chunk in iter_text_slices(columns[0], max_bytes)
        )
        return pa.concat_arrays(
            [_as_array(func(*chunk), arrow_type) for chunk in chunks]
        )

    # Mark as nondeterministic so Catalyst doesn't duplicate the call in every filter on its result.
    return arrow_udf(process_texts, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return the rows it yields."""
    spark_type, arrow_type = _prepare_udf(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_struct_array(_as_array(result, arrow_type))
            # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, spark_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Any], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    spark_type, arrow_type = _prepare_udf(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(_as_array(func(group), arrow_type))

    return df.groupBy(*keys).applyInArrow(process_group, spark_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"], max_bytes)
    )


def _prepare_udf(spark: SparkSession, return_type: str) -> tuple[DataType, pa.DataType]:
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    spark_type = DataType.fromDDL(return_type)
    return spark_type, to_arrow_type(spark_type)


def _as_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        children = [_as_array(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type)
