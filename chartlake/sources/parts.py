"""Concatenate part files into a single file without routing data through the driver."""

import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.sources.storage import Location

_BLOCK_BYTES = 16 << 20


def concat_parts(parts: Sequence[Location], target: Location) -> list[int]:
    """Concatenate staged parts into a new file; return their offsets followed by the total size.

    The parts may be consumed. On a mounted file system, a separate task copies each part to its
    offset. File systems with native concat, such as HDFS, relink blocks without moving data. Other
    stores allow only one writer per object, so a single task streams all the parts (as a multipart
    upload on S3).
    """
    spark = target.spark
    offsets = [0, *accumulate(part.size() for part in parts)]
    if target.mounted_path:
        with open(target.mounted_path, "xb") as file:
            file.truncate(offsets[-1])
        task_args = [
            (part.mounted_path, offset) for part, offset in zip(parts, offsets)
        ]
        _run_in_tasks(spark, task_args, partial(_copy_to_offset, target.mounted_path))
    elif target.can_concatenate():
        target.concatenate(parts)
    else:
        _run_in_tasks(spark, [([part.real_uri() for part in parts],)], _stream_parts)
        Location(spark, f"{parts[0].uri}.joined").move_to(target)
    return offsets


def map_in_tasks(
    spark: SparkSession,
    task_args: Sequence[tuple],
    func: Callable[..., Iterable[pa.RecordBatch] | None],
    schema: StructType | str,
) -> DataFrame:
    """Call `func` in one Spark task per argument tuple and return the resulting rows."""

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from func(*task_args[index]) or ()

    return spark.range(len(task_args), numPartitions=max(len(task_args), 1)).mapInArrow(
        run_partition, schema
    )


def _run_in_tasks(
    spark: SparkSession, task_args: Sequence[tuple], func: Callable[..., None]
) -> None:
    map_in_tasks(spark, task_args, func, "id long").write.format("noop").mode(
        "append"
    ).save()


def _copy_to_offset(target: str, part: str, offset: int) -> None:
    """Copy `part` into `target` at `offset`. Idempotent on retry; fails without shared storage."""
    with open(part, "rb") as part_file, open(target, "r+b") as target_file:
        target_file.seek(offset)
        shutil.copyfileobj(part_file, target_file, _BLOCK_BYTES)


def _stream_parts(part_uris: Sequence[str]) -> None:
    file_system, first_path = FileSystem.from_uri(part_uris[0])
    with file_system.open_output_stream(f"{first_path}.joined") as output_stream:
        for uri in part_uris:
            with file_system.open_input_stream(FileSystem.from_uri(uri)[1]) as part:
                shutil.copyfileobj(part, output_stream, _BLOCK_BYTES)
