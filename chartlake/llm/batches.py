"""Apply NumPy functions to a column in size-limited Arrow batches."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chartlake.llm import ragged

# Intermediate arrays are tens of times larger than the input text.
SLICE_SIZE = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4_000_000

BatchFunction = Callable[[pa.Array], Mapping[str, Any]]


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: BatchFunction,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing existing columns with the same names.

    `batch_fn` receives `input_col`, which must not be null, in slices of at most `slice_size` bytes
    or elements; an oversized value gets its own slice. It returns a sequence for each new column.
    No other column is serialized to Python, and no shuffle is needed.
    """
    limit_batch_bytes(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(batch, slice_size):
                outputs = batch_fn(batch[batch_slice])
                arrays = [
                    _to_arrow_array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused across tasks, so release memory that Arrow's pool would retain.
        pa.default_memory_pool().release_unused()

    # Expand the struct with a generator (inline) so downstream filters do not re-evaluate the UDF.
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(result_col, compute_batches(input_col)).drop(
        *output_schema.names
    )
    return result_df.select("*", F.inline(F.array(result_col))).drop(result_col)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured.

    Document batches reach Spark's 64 MB default, and each task holds several off-heap copies of a
    batch that no memory manager tracks.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def slice_by_size(values: pa.Array, max_size: int = SLICE_SIZE) -> list[slice]:
    """Split a string or list array into slices of at most `max_size` bytes or elements.

    An oversized value gets its own slice.
    """
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return list(ragged.bounded_slices(ragged.offsets_of(lengths.to_numpy()), max_size))


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model once per Python worker so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedModel(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _SelfContainedModel:
    """Wrapper that unpickles to the model itself, even where this package is not installed."""

    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
