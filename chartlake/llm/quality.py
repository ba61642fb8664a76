"""Score document quality with heuristic rules and a calibrated n-gram classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns, slice_by_size
from chartlake.llm.documents import collect_labelled_sample, sanitize_text
from chartlake.llm.logistic import Features, LogisticModel
from chartlake.llm.ngrams import Words, is_space, ngram_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAM_ORDERS = (1, 2)
CHARACTER_NGRAM_ORDERS = (2, 4)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_probability double"
)
_CALIBRATION_FRACTION = 0.25
_REG_PARAM = 0.3


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. They are fixed, so each document is evaluated independently."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 12 << 20,
) -> LogisticModel:
    """Train the classifier on `labels`, with columns `doc_id` and `quality` (1 = good, 0 = bad).

    Samples at most `max_rows` untruncated texts and `max_bytes` bytes. Three quarters of the sample
    are used for fitting and the rest for probability calibration. Null labels and labels for
    unknown documents are ignored; with no usable labels, the model always predicts 0.5.
    """
    is_good = (F.col("quality").cast("int") > 0).alias("label")
    sample = collect_labelled_sample(
        documents, labels.select("doc_id", is_good), max_rows, max_bytes
    )
    n_calibration = int(len(sample) * _CALIBRATION_FRACTION)
    model = LogisticModel.fit(
        *_build_training_examples(sample[n_calibration:]), _REG_PARAM
    )
    return model.calibrated(*_build_training_examples(sample[:n_calibration]))


def score_quality(
    documents: DataFrame,
    model: LogisticModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter flags, replacing existing columns with the same names.

    - `n_words`, `word_chars`: counts of words, split on ASCII whitespace, and their code points.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a word trigram that repeats in the text.
    - `quality_probability`: the calibrated probability that the document would be labelled good.
    - `base_failed`: whether the document is too short or too repetitive.
    - `kept`: whether it passes those rules and meets the probability threshold.

    Null or empty texts have zero counts and fail the filter. Long texts are not truncated. Rows are
    scored independently, so duplicates get identical results and empty input gives empty output.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = Words.of(texts)
        probability = model.probabilities(_extract_features(texts, words))
        return {
            **_compute_text_counts(texts, words),
            "quality_probability": probability,
        }

    too_short = F.col("n_words") < thresholds.min_words
    repetitive = 100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col(
        "n_words"
    )
    passes_classifier = F.col("quality_probability") >= thresholds.min_probability
    return (
        add_computed_columns(
            documents, sanitize_text(), compute_metrics, _METRICS_SCHEMA
        )
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~F.col("base_failed") & passes_classifier)
    )


def drop_low_quality(
    documents: DataFrame,
    model: LogisticModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving input columns even if names collide."""
    wrapped = documents.select(F.struct("*").alias("row"), "text")
    return score_quality(wrapped, model, thresholds).filter("kept").select("row.*")


def _build_training_examples(sample: pa.Table) -> tuple[list[Features], np.ndarray]:
    texts = sample["text"].combine_chunks()
    features = [
        _extract_features(texts[chunk], Words.of(texts[chunk]))
        for chunk in slice_by_size(texts)
    ]
    return features, sample["label"].to_numpy().astype(float)


def _extract_features(texts: pa.Array, words: Words) -> Features:
    ngram_inputs = [
        (words.hashes(), words.offsets, WORD_NGRAM_ORDERS),
        (*ragged.code_points(texts), CHARACTER_NGRAM_ORDERS),
    ]
    return Features.of(
        (ngram_hashes(symbols, offsets, n), offsets)
        for symbols, offsets, orders in ngram_inputs
        for n in orders
    )


def _compute_text_counts(texts: pa.Array, words: Words) -> dict:
    data, offsets = ragged.from_binary(texts)
    is_space_or_continuation = is_space(data) | ((data & 0xC0) == 0x80)
    byte_strings = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(offsets)
        - ragged.counts(is_space_or_continuation, offsets),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in byte_strings
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in byte_strings],
        "n_repeat_words": ragged.counts(_repeated_ngram_mask(words), words.offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its document.

    To avoid hash collisions, n-grams are dictionary-encoded one word at a time, starting from the
    document index.
    """
    doc_indices = ragged.parent_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + REPEAT_WINDOW <= words.offsets[1:][doc_indices]
    )
    ngram_ids = doc_indices[starts]
    for step in range(REPEAT_WINDOW):
        ngram_keys = pa.array(
            ngram_ids * len(words.vocabulary) + words.codes[starts + step]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(doc_indices), bool)
    mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
