"""Run NumPy code over Arrow batches of documents. Memory use scales with slice size rather than partition size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pushback
from pushback.sources import files
from pushback.sources.scratch import create_scratch_folder

# Target slice size, which a single long text may exceed. Each row adds a fixed overhead on top of its text.
_SLICE_BYTES = 1024 * 1024
_ROW_BYTES = 256
# Each task holds several batches off-heap, so Spark's default of 64 MB is costly for full documents.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * _SLICE_BYTES

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size, unless it is already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, once per application."""
    package_dir = Path(pushback.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark).path
    zip_path = files.join(folder, f"{Path(folder).name}.zip")
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def _slice_batch(batch: pa.RecordBatch, column_index: int) -> Iterator[pa.RecordBatch]:
    values = batch.column(column_index)
    is_list = pa.types.is_nested(values.type)
    lengths = (
        pc.list_value_length(values)
        if is_list
        else pc.binary_length(values.cast(pa.large_binary()))
    )
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // _SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    added_ddl: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Append the columns declared in `added_ddl`, replacing existing columns of the same name. Does not shuffle.

    `compute` receives one Arrow array per input column and returns one sequence per added column. It is called on
    slices of rows, with slice boundaries based on the size of the first input column.
    """
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    lowercase_names = [name.lower() for name in df.columns]
    input_indices = [lowercase_names.index(name) for name in inputs]
    passthrough_indices = [
        i for i, name in enumerate(lowercase_names) if name not in added_schema.names
    ]
    # Reference columns by position, because the caller's column names may be duplicated or contain dots.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(lowercase_names))))
    schema = StructType(
        [positional_df.schema[i] for i in passthrough_indices] + added_schema.fields
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, input_indices[0]):
                results = compute(*(chunk.column(i) for i in input_indices))
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, added_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column(i) for i in passthrough_indices] + arrays,
                    schema.names,
                )
            # Workers are reused across tasks, and the allocators would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    output_names = [df.columns[i] for i in passthrough_indices] + added_schema.names
    return positional_df.mapInArrow(transform_batches, schema).toDF(*output_names)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the raw bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def string_array(texts: Sequence[bytes], null_source: pa.Array) -> pa.Array:
    """Invert `utf8_bytes`, copying the null mask from `null_source`. Like Spark, this allows malformed UTF-8."""
    return pa.array(
        texts, pa.binary(), mask=null_source.is_null().to_numpy(zero_copy_only=False)
    ).view(pa.string())


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
