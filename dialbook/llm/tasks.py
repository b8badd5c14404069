"""Helpers for running NumPy code on size-bounded slices of texts inside Spark tasks."""

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dialbook.llm.columns import whole_text, with_struct_fields
from dialbook.operators.staging import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text; at this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def text_bytes(text_column: str) -> Column:
    """Return ``text_column`` as UTF-8 bytes, the format in which tasks receive text."""
    return whole_text(text_column).cast("binary")


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def with_computed_columns(
    df: DataFrame,
    text_column: str,
    compute: Callable[[list[bytes]], tuple],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which maps a slice of texts to one array per column.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    distribute_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = (
            compute(texts[row_slice].to_pylist())
            for row_slice in slice_by_bytes(texts, slice_bytes)
        )
        typed_results = (
            [pa.array(values, field.type) for values, field in zip(result, fields)]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=fields)
                for arrays in typed_results
            ]
        )

    return with_struct_fields(
        df, arrow_udf(compute_batch, return_type)(text_bytes(text_column))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after distributing this library to the executors."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks, and NumPy cannot reuse that memory."""
    pa.default_memory_pool().release_unused()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors. If it runs from an archive, ``--py-files`` has already done so."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_file = create_scratch_folder(spark, "code") / "dialbook_tasks.zip"
    archive_file.create_bytes(buffer.getvalue())
    context.addPyFile(archive_file.path)
    _contexts_with_library.add(context)
