"""Executor-side functions that read the rows added by table versions from their manifests."""

import json
import posixpath
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

# Keep batches small because a raw body can reach 0.5 MB.
_ROWS_PER_BATCH = 512


def added_files(
    table_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the data files added by each `version` that are still in the latest snapshot.

    Files overwritten by a later version are skipped, since that version yields their replacements.
    """
    file_system, table_path = FileSystem.from_uri(table_uri)

    def list_visible_files(folder: str) -> list[str]:
        entries = file_system.get_file_info(
            FileSelector(f"{table_path}/{folder}", recursive=True)
        )
        visible = (
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        )
        return sorted(entry.path for entry in visible if entry.is_file)

    def read_manifest_folders(manifest_path: str) -> set[str]:
        with file_system.open_input_stream(manifest_path) as stream:
            return set(json.load(stream)["folders"])

    for batch in batches:
        manifests = list_visible_files("versions")
        active = read_manifest_folders(manifests[-1])
        for version in batch["version"].to_pylist():
            previous = (
                read_manifest_folders(manifests[version - 2]) if version > 1 else set()
            )
            for folder in sorted(
                active & read_manifest_folders(manifests[version - 1]) - previous
            ):
                files = [
                    posixpath.relpath(file, table_path)
                    for file in list_visible_files(f"data/{folder}")
                ]
                yield pa.record_batch({"file": files})


def rows_of_files(
    table_uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each `file`, deriving partition columns from its Hive-style path."""
    file_system, table_path = FileSystem.from_uri(table_uri)
    for batch in batches:
        for file in batch["file"].to_pylist():
            partition_values = dict(
                name.split("=", 1) for name in file.split("/") if "=" in name
            )
            data_columns = [
                name for name in schema.names if name not in partition_values
            ]
            with pq.ParquetFile(
                f"{table_path}/{file}",
                filesystem=file_system,
                coerce_int96_timestamp_unit="us",
            ) as parquet_file:
                for rows in parquet_file.iter_batches(
                    _ROWS_PER_BATCH, columns=data_columns
                ):
                    for name, value in partition_values.items():
                        rows = rows.append_column(
                            name, pa.repeat(unquote(value), len(rows))
                        )
                    yield rows.select(schema.names).cast(schema)
