"""Helpers for building small document DataFrames. All texts are synthetic test data."""

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm.plans import BYTE_PAIR_FILE, END_ID, get_vocabulary_path


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text made of synthetic, letters-only words."""
    rng = Random(seed)
    syllables = str.maketrans(
        dict(zip("0123456789", "ba de ki lo mu na po ri su te".split()))
    )
    return " ".join(
        str(rng.randrange(vocab_size)).translate(syllables) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "two  spaces,   three\n\n and\ttabs \n",
    "no\N{NO-BREAK SPACE}break \N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}wide\x85next \x1c line",
    "Größe ÉTÉ naïve 日本語のテキスト 🙂🙂 é\x00",
    "it's <|endoftext|> they'll 'tis </s>",
    "a" * 3000,
    generate_text(0, 120_000),
]

# Includes null, negative and duplicate IDs, plus one fully duplicated row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (-7, "below"),
    (3, "y"),
    (3, "x"),
]


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame with `doc_id` and `text` columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_extra_columns(df, *names):
    """Add constant columns with the given names, plus some whose names require quoting."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "row", "a.b", "c d"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@cache
def _load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(BYTE_PAIR_FILE))


def get_reference_token_ids(text: str | None) -> list[int]:
    """Encode the full text with the `tokenizers` library and append the end-of-text ID."""
    return [
        *_load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def unpack_token_ids(packed_ids: bytes, dtype="<u2") -> list[int]:
    return np.frombuffer(packed_ids, dtype).tolist()
