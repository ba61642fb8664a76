"""Write each table to a single named CSV file that round-trips losslessly.

Files are UTF-8 with a header and LF-terminated records. Null is an empty field and an empty string
is `""`. In quoted fields, `escape` precedes a quote or another escape; the default doubles the
quote, as in RFC 4180.

Spark writes part files in parallel, and `concat_parts` concatenates them. The part offsets fall on
record boundaries, so the file can also be read back in parallel.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.sources.parts import map_in_tasks, concat_parts
from chartlake.sources.storage import Location

QUOTE = '"'

_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class CsvFile:
    """A CSV file. `boundaries` are record-aligned byte offsets, starting after the header."""

    location: Location
    schema: StructType
    escape: str
    boundaries: Sequence[int]

    def header(self) -> str:
        """Return the header line."""
        return self.location.read_text(self.boundaries[0] - 1)

    def read(self) -> DataFrame:
        """Read the file with one task per split. Arrow parses records and Spark casts values."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.schema.names]
        )
        read_split = partial(
            _read_csv_split, self.location.real_uri(), string_schema.names, self.escape
        )
        raw_df = map_in_tasks(
            self.location.spark,
            list(pairwise(self.boundaries)),
            read_split,
            string_schema,
        )
        return raw_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )


def write_csv_file(
    df: DataFrame, folder: Location, file_name: str, escape: str = QUOTE
) -> CsvFile:
    """Write `df` to a single file, replacing any existing file only once the write is complete."""
    if (
        len(escape) != 1
        or not escape.isascii()
        or escape.isalnum()
        or escape in ",+-.: \r\n"
    ):
        raise ValueError(f"{escape!r} cannot serve as the escape character")
    target = folder / file_name
    with folder.temporary_child("staging") as staging:
        parts_dir = staging / "parts"
        staged_file = staging / file_name
        csv_line = F.concat_ws(
            ",", *(_format_cell(field, escape) for field in df.schema)
        )
        df.select(csv_line).write.text(parts_dir.uri, compression="none", lineSep="\n")
        names = ["header", *parts_dir.names()]
        (parts_dir / "header").write_text(",".join(df.columns) + "\n")
        offsets = concat_parts([parts_dir / name for name in names], staged_file)
        staged_file.publish_as(target)
    return CsvFile(target, df.schema, escape, sorted(set(offsets[1:])))


def _format_cell(field: StructField, escape: str) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        escaped = text
        for char in dict.fromkeys([escape, QUOTE]):
            escaped = F.replace(escaped, F.lit(char), F.lit(escape + char))
        # Without quotes, some readers trim surrounding spaces and skip comment-like lines.
        needs_quotes = text.rlike(
            rf'[",\x00-\x1f\x{ord(escape):02x}]|\A(?:[ #]|\z)| \z'
        )
        text = F.when(
            needs_quotes, F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
        ).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _read_csv_split(
    uri: str, names: list[str], escape: str, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    options = (
        csv.ReadOptions(
            column_names=names, skip_rows=1, block_size=_BLOCK_BYTES, use_threads=False
        ),
        csv.ParseOptions(
            newlines_in_values=True,
            ignore_empty_lines=False,
            escape_char=escape != QUOTE and escape,
        ),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            check_utf8=False,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        # Start at the preceding line feed so a leading value is not mistaken for a byte order mark.
        yield from csv.open_csv(file.get_stream(start - 1, end - start + 1), *options)
