"""Encode a text column to SentencePiece ids and decode it back, both without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns, broadcast_model
from chartlake.llm.documents import sanitize_text
from chartlake.llm.pieces.transducer import PieceTransducer
from chartlake.llm.word_cache import SLICE_BYTES


def encode_texts(documents: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add or replace the `ids`, `n_tokens` and `round_trips` columns.

    `round_trips` is true if the ids decode to exactly the input text. It is false if the text has
    the word marker U+2581, which decodes to a space, or if the model drops spaces or characters.

    A null or empty text yields no ids, and long texts are never truncated. Rows are encoded
    independently, so duplicates get identical ids and an empty input stays empty.
    """
    transducer_bc = broadcast_model(documents.sparkSession, transducer)

    def encode(texts: pa.Array) -> dict:
        ids, offsets = transducer_bc.value.encode(texts)
        decoded = pa.array(transducer_bc.value.decode(ids, offsets), texts.type)
        return {
            "ids": pa.LargeListArray.from_arrays(offsets, ids),
            "n_tokens": np.diff(offsets),
            "round_trips": pc.equal(decoded, texts),
        }

    added_schema = "ids array<int>, n_tokens long, round_trips boolean"
    return add_computed_columns(
        documents, sanitize_text(), encode, added_schema, SLICE_BYTES
    )


def decode_ids(df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add or replace `text`, decoded from the `ids` array.

    A null or empty array decodes to an empty string. Control pieces are skipped, null and
    out-of-vocabulary ids decode to the model's unknown symbol, and invalid UTF-8 bytes to U+FFFD.
    """
    transducer_bc = broadcast_model(df.sparkSession, transducer)

    def decode(ids: pa.Array) -> dict:
        offsets = ragged.offsets_of(ids.value_lengths().to_numpy())
        return {
            "text": transducer_bc.value.decode(
                ids.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return add_computed_columns(df, F.coalesce("ids", F.array()), decode, "text string")
