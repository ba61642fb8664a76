"""Train the span model, and detect and redact PII in documents without shuffling their text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import add_computed_columns
from chartlake.llm.documents import collect_labelled_sample, sanitize_text
from chartlake.llm.pii.crf import Example, SpanModel
from chartlake.llm.pii.examples import generate_synthetic_examples
from chartlake.llm.pii.patterns import PII_KINDS, Span, pattern_spans
from chartlake.llm.pii.segments import CUE_PATTERN

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def train_span_model(
    documents: DataFrame,
    annotated: Sequence[Example] = (),
    planted: int = 4000,
    max_rows: int = 200,
    max_bytes: int = 1 << 20,
) -> SpanModel:
    """Train a span model on `planted` synthetic examples plus any `annotated` examples.

    Synthetic examples draw their context from a sample of at most `max_rows` documents and
    `max_bytes` bytes, falling back to random words if the sample has no usable ones.
    """
    labels_df = documents.select("doc_id", F.lit(True).alias("label"))
    sample = collect_labelled_sample(documents, labels_df, max_rows, max_bytes)
    examples = [
        *generate_synthetic_examples(sample["text"].to_pylist(), planted),
        *annotated,
    ]
    return SpanModel.fit(
        [examples[i] for i in np.random.default_rng(0).permutation(len(examples))]
    )


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace the `spans` column, an array of (`kind`, `start`, `end`, `by_pattern`) structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted in
    `PII_KINDS` order, then by start. All regex matches are included, even where kinds overlap;
    model predictions are added unless contained in a regex match.

    Null or empty text yields no spans, and long text is scanned without truncation. Rows are
    processed independently, so duplicate rows get identical spans and empty input stays empty.
    """
    return add_computed_columns(
        documents,
        sanitize_text(),
        lambda texts: {"spans": _detect_spans(texts, model)},
        _SPANS_SCHEMA,
    )


def redact_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. All rows are preserved. Null text,
    text without spans and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> dict:
        texts_with_spans = zip(texts, _detect_spans(texts, model))
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return {"masked": masked_texts}

    wrapped_df = documents.select(F.struct("*").alias("row"))
    redacted_row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    masked_df = add_computed_columns(
        wrapped_df, sanitize_text("row.text"), redact, "masked string"
    )
    return masked_df.select(redacted_row.alias("row")).select("row.*")


def _detect_spans(texts: pa.Array, model: SpanModel) -> list[list[tuple]]:
    """Return the regex matches and model predictions for each text.

    Texts not matching `CUE_PATTERN` are skipped: they cannot contain a match or candidate segment.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, CUE_PATTERN))
    candidate_texts = texts.take(row_indices).to_pylist()
    for row_index, text, predicted in zip(
        row_indices.to_pylist(), candidate_texts, model.find(candidate_texts)
    ):
        matches = pattern_spans(text)
        spans = [(*span, True) for span in matches]
        spans += [
            (*span, False)
            for span in _drop_contained_spans(predicted, matches, len(text))
        ]
        spans_by_row[row_index] = sorted(
            spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:])
        )
    return spans_by_row


def _drop_contained_spans(
    spans: list[Span], covering_spans: list[Span], text_length: int
) -> list[Span]:
    max_end = np.zeros(text_length, np.int32)
    for _, start, end in covering_spans:
        max_end[start:end] = np.maximum(max_end[start:end], end)
    return [span for span in spans if max_end[span.start] < span.end]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
