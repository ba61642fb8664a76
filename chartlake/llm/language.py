"""Identify languages with a small byte-level convolutional network.

Each text is lowercased and split into fixed-length windows. Each window passes through a byte
embedding, convolutions of several widths, global max pooling and a softmax classifier. The text's
probabilities are the mean over its windows, weighted by their length in bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns
from chartlake.llm.documents import collect_labelled_sample, sanitize_text
from chartlake.llm.optimize import Adam
from chartlake.operators.joins import lookup
from chartlake.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

# Windows overlap by this many bytes so the filters also see n-grams that span a boundary.
_OVERLAP = max(FILTER_WIDTHS) - 1
# UTF-8 never uses this byte.
_PADDING = 0xFF
# Small enough for the filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_WINDOWS_PER_STEP = 96
_MIN_TRAINING_WINDOW = 12
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A CNN language classifier. Filters are columns of one matrix, zero-padded to equal width."""

    languages: list[str]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        data, offsets = _to_padded_bytes(texts)
        window_offsets = ragged.offsets_of(-(-np.diff(offsets) // WINDOW_BYTES))
        text_idx = ragged.parent_indices(window_offsets)
        starts = offsets[text_idx] + WINDOW_BYTES * ragged.local_indices(window_offsets)
        remaining = offsets[text_idx + 1] - starts
        windows = _extract_windows(data, starts, remaining)
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._respond(windows[batch])[1].max(axis=0)
        weights = np.minimum(remaining, WINDOW_BYTES) / np.diff(offsets)[text_idx]
        probs = np.zeros((len(texts), len(self.languages)))
        np.add.at(probs, text_idx, self._classify(pooled)[1] * weights[:, None])
        return np.array(self.languages, object)[probs.argmax(axis=1)], probs.max(
            axis=1
        ).clip(0, 1)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def loss(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy of labelled windows and its gradient for each parameter."""
        rows = np.arange(len(labels))
        patches, activations = self._respond(windows)
        hidden, errors = self._classify(activations.max(axis=0))
        loss = -np.log(errors[rows, labels] + 1e-30).mean()
        errors[rows, labels] -= 1
        errors /= len(labels)
        grad_pooled = (errors @ self.output.T) * (hidden > 0)
        max_idx = activations.argmax(axis=0)
        grad_filters = np.einsum(
            "bfp,bf->pf", patches[max_idx, rows[:, None]], grad_pooled
        )
        byte_ids = windows[
            rows[:, None, None], max_idx[:, :, None] + np.arange(_OVERLAP + 1)
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embeddings = np.column_stack(
            [np.bincount(byte_ids, col, 256) for col in grad_patches.T]
        )
        return loss, [
            grad_embeddings,
            grad_filters * _filter_width_mask(len(self.filter_bias)),
            grad_pooled.sum(axis=0),
            hidden.T @ errors,
            errors.sum(axis=0),
        ]

    def _respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and filter activations, indexed by position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    rows_per_language: int = 1000,
    filters_per_width: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on up to `max_rows` texts and `max_bytes` bytes.

    Each language is first downsampled to about `rows_per_language` so rare ones stay represented.
    Each step samples windows of random position and length, uniformly across languages. Rows with
    no id, no language or no letters are skipped; if no rows remain, the model has no languages.
    Training is deterministic for the same documents.
    """
    labelled_df = documents.filter(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
    )
    labels_df = labelled_df.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    )
    sample = collect_labelled_sample(
        labelled_df,
        _downsample_by_label(labels_df, rows_per_language),
        max_rows,
        max_bytes,
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL")).sort_by(
        "label"
    )
    languages, first_rows, row_counts = np.unique(
        sample["label"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    model = init_language_model(languages.tolist(), filters_per_width, rng)
    if not model.languages:
        return model
    data, offsets = _to_padded_bytes(sample["text"].combine_chunks())
    optimizer = Adam(model.parameters, _LEARNING_RATE, steps)
    for _ in range(steps):
        lang_idx = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        text_idx = first_rows[lang_idx] + rng.integers(row_counts[lang_idx])
        target_lengths = rng.integers(
            _MIN_TRAINING_WINDOW, 2 * WINDOW_BYTES, len(text_idx)
        )
        lengths = np.minimum(target_lengths, offsets[text_idx + 1] - offsets[text_idx])
        starts = rng.integers(offsets[text_idx], offsets[text_idx + 1] - lengths + 1)
        optimizer.step(model.loss(_extract_windows(data, starts, lengths), lang_idx)[1])
    return model


def _downsample_by_label(labels_df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample rows independently by hash, so a frequent label is never shuffled to a single task."""
    counts_df = materialize(labels_df.groupBy("label").count())
    bucket = F.pmod(F.xxhash64("label", "doc_id"), "count")
    return lookup(labels_df, counts_df, ["label"], "inner").filter(
        bucket < rows_per_label
    )


def init_language_model(
    languages: list[str], filters_per_width: int, rng: np.random.Generator
) -> LanguageModel:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    num_filters = filters_per_width * len(FILTER_WIDTHS)
    width_mask = _filter_width_mask(num_filters)
    return LanguageModel(
        languages,
        embeddings=sample_normal(0.3, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.2, *width_mask.shape) * width_mask,
        filter_bias=sample_normal(0, num_filters),
        output=sample_normal(0.1, num_filters, len(languages)),
        output_bias=sample_normal(0, len(languages)),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its `score`, which ranges from 0 to 1.

    Predictions use the full text and no other column. Null texts and texts without letters get
    `und` and 0, as do all texts if the model has no languages. Ties are broken by language name.
    Rows are scored independently, so duplicates get equal results and an empty input stays empty.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def predict(texts: pa.Array) -> dict:
        language, score = model.predict(texts)
        return {
            "lang_pred": np.where(score > 0, language, UNDETERMINED),
            "score": score,
        }

    input_text = F.when(F.col("text").rlike(r"\p{L}"), sanitize_text()).otherwise("")
    return add_computed_columns(
        documents, input_text, predict, "lang_pred string, score double"
    )


def _filter_width_mask(num_filters: int) -> np.ndarray:
    """Return a mask of the filter matrix entries that may be nonzero."""
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return np.arange(max(FILTER_WIDTHS)).repeat(EMBEDDING_SIZE)[:, None] < widths


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(pc.utf8_lower(texts))
    return np.pad(data, (0, WINDOW_BYTES + _OVERLAP)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(data, WINDOW_BYTES + _OVERLAP)[starts]
    windows[np.arange(WINDOW_BYTES + _OVERLAP) >= lengths[:, None]] = _PADDING
    return windows
