"""Store a tokenized corpus as flat files that can be memory-mapped for training.

    manifest.json       the token id dtype and the ordered list of shards, each with its `base`
    <shard>.tokens      the concatenated token ids of the shard's documents
    <shard>.offsets     uint64: 0, followed by each document's end offset in tokens
    <shard>.documents   per document, its int64 id and a flag byte that is 1 if the id is null

All numbers are little-endian. A shard's base is the total token count of the preceding shards, so
base plus offset gives a document's global start offset.

Each task writes one shard, under a name unique to the task attempt. The manifest is written last
and lists only the attempts that Spark accepted, so partial output from a lost executor never
becomes part of the corpus.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import ragged
from chartlake.llm.batches import limit_batch_bytes, broadcast_model, slice_by_size
from chartlake.llm.documents import select_id_and_text
from chartlake.llm.tokens import DocumentEncoder
from chartlake.llm.word_cache import SLICE_BYTES
from chartlake.sources.storage import Location

MANIFEST_FILE = "manifest.json"
OFFSET_DTYPE = np.dtype("<u8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_IDS_PER_BATCH = 1 << 19


def write_token_files(
    documents: DataFrame,
    encoder: DocumentEncoder,
    folder: Location,
    n_shards: int | None = None,
) -> None:
    """Tokenize all documents and write them to `folder` in ascending `doc_id` order.

    The folder must not already contain a corpus, and must be on a file system that Arrow can open
    from every executor. If `n_shards` is omitted, shards follow Spark's shuffle partitioning. Only
    two counts per shard are collected to the driver, where the bases are computed as prefix sums.

    A null or empty text encodes to just the end id, and long texts are never split across shards.
    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are all written.
    Other columns are ignored. Empty input produces a corpus with no shards.
    """
    if (folder / MANIFEST_FILE).exists():
        raise FileExistsError(f"{folder.uri} holds a corpus already")
    folder.make_folder()
    limit_batch_bytes(documents.sparkSession)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie_break")]
    write_partition = partial(
        _write_shard, folder.real_uri(), broadcast_model(folder.spark, encoder)
    )
    shard_stats = sorted(
        select_id_and_text(documents)
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*([n_shards] if n_shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "name string, documents long, tokens long")
        .collect()
    )
    bases = accumulate((shard.tokens for shard in shard_stats), initial=0)
    entries = [
        {**shard.asDict(), "base": base} for shard, base in zip(shard_stats, bases)
    ]
    temp_manifest = folder.unique_child("_manifest")
    temp_manifest.write_text(
        json.dumps({"dtype": encoder.dtype.str, "shards": entries}, indent=1)
    )
    temp_manifest.move_to(folder / MANIFEST_FILE)


def read_token_files(folder: Location, dtype: str | None = None) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and binary `ids`.

    Token ids keep their stored type unless a NumPy `dtype` is given to upcast them to.
    """
    manifest = json.loads((folder / MANIFEST_FILE).read_text())
    n_shards = len(manifest["shards"])
    return folder.spark.range(n_shards, numPartitions=max(n_shards, 1)).mapInArrow(
        partial(_read_shards, folder.real_uri(), manifest, dtype or manifest["dtype"]),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class Shard:
    """Random access to one shard without Spark: `shard[n]` returns the nth document's token ids.

    Files on a locally mounted file system are memory-mapped. Other file systems use range reads.
    """

    def __init__(self, folder_uri: str, name: str, dtype: str):
        file_system, folder = FileSystem.from_uri(folder_uri)
        is_local = isinstance(file_system, LocalFileSystem)
        open_file = pa.memory_map if is_local else file_system.open_input_file
        self.dtype = np.dtype(dtype)
        self._tokens = open_file(f"{folder}/{name}.tokens")
        self.offsets = np.frombuffer(
            open_file(f"{folder}/{name}.offsets").read_buffer(), "<i8"
        )
        documents_buffer = open_file(f"{folder}/{name}.documents").read_buffer()
        self.documents = np.frombuffer(documents_buffer, DOCUMENT_DTYPE)
        if (
            len(self.offsets) != len(self) + 1
            or self.offsets[-1] * self.dtype.itemsize != self._tokens.size()
        ):
            raise OSError(f"the files of the shard {name} do not agree in length")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.ids(self.offsets[index], self.offsets[index + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, which need not align with document boundaries."""
        self._tokens.seek(start * self.dtype.itemsize)
        buffer = self._tokens.read_buffer((stop - start) * self.dtype.itemsize)
        return np.frombuffer(buffer, self.dtype)


def _write_shard(
    folder_uri: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"], SLICE_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    name = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "documents")
        )
        offsets_file.write(np.zeros(1, OFFSET_DTYPE))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = ragged.from_binary(
                encoder.value(chunk["text"]), encoder.value.dtype
            )
            entries = np.zeros(len(chunk), DOCUMENT_DTYPE)
            entries["doc_id"] = chunk["doc_id"].fill_null(0)
            entries["is_null"] = chunk["doc_id"].is_null()
            tokens_file.write(ids)
            offsets_file.write((n_tokens + offsets[1:]).astype(OFFSET_DTYPE))
            documents_file.write(entries.tobytes())
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
    yield pa.record_batch(
        {"name": [name], "documents": [n_documents], "tokens": [n_tokens]}
    )


def _read_shards(
    folder_uri: str, manifest: dict, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_index in chain.from_iterable(
        batch["id"].to_pylist() for batch in batches
    ):
        entry = manifest["shards"][shard_index]
        shard = Shard(folder_uri, entry["name"], manifest["dtype"])
        for row_slice in ragged.bounded_slices(shard.offsets, _IDS_PER_BATCH):
            offsets = shard.offsets[row_slice.start : row_slice.stop + 1]
            documents = shard.documents[row_slice]
            ids = shard.ids(offsets[0], offsets[-1]).astype(
                dtype, casting="safe", copy=False
            )
            doc_ids = documents["doc_id"].copy()
            is_null = documents["is_null"].copy()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=is_null),
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.to_binary(ids, offsets - offsets[0]).cast(
                        pa.binary()
                    ),
                }
            )
