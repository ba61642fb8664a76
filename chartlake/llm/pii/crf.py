"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a text window into labelled segments. Its score is the sum of each segment's
feature weights for its label, plus the transition weights between adjacent labels. Label 0 marks a
single non-entity token, with a segment score of 0; label n corresponds to `PII_KINDS[n - 1]`.

Dynamic programming is vectorized across windows: step n processes the nth token of every window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from chartlake.llm import ragged
from chartlake.llm.optimize import Adam
from chartlake.llm.pii.patterns import PII_KINDS, Span
from chartlake.llm.pii.segments import MAX_TOKENS, Tokens, find_candidate_windows

NUM_LABELS = len(PII_KINDS) + 1

Example = tuple[str, Sequence[Span]]

# Low enough to rule out a choice but, unlike -inf, safe to subtract.
_IMPOSSIBLE_SCORE = -1e9
_WINDOWS_PER_BATCH = 2048
_TOKENS_PER_BLOCK = 4096
_MIN_FEATURE_COUNT = 10
_EXAMPLES_PER_STEP = 100
_LEARNING_RATE = 0.15
_REGULARISATION = 1e-5


class Block(NamedTuple):
    """Token indices (`last`), split into steps by `offsets`, and the candidates ending at them."""

    last: np.ndarray
    offsets: np.ndarray
    which: np.ndarray
    before: np.ndarray
    features: np.ndarray

    def steps(self) -> list[slice]:
        return list(map(slice, self.offsets[:-1].tolist(), self.offsets[1:].tolist()))


@dataclass(frozen=True)
class SpanModel:
    """A PII span tagger. `weights` has one row per feature and a final zero row for unknown ones."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 5) -> "SpanModel":
        """Train by maximum likelihood on texts and their spans, which must not overlap.

        A span that is not a candidate segment cannot be learned and is treated as non-entity text.
        """
        batches = [
            Batch.of(examples[start : start + _EXAMPLES_PER_STEP])
            for start in range(0, len(examples), _EXAMPLES_PER_STEP)
        ]
        batches = [batch for batch in batches if batch]
        features = _select_informative_features(batches)
        model = cls(
            features,
            np.zeros((len(features) + 1, NUM_LABELS)),
            np.zeros((NUM_LABELS, NUM_LABELS)),
        )
        optimizer = Adam(
            [model.weights, model.transitions], _LEARNING_RATE, epochs * len(batches)
        )
        for batch in batches * epochs:
            _, weight_grad, transition_grad = model.loss(batch)
            weight_grad += _REGULARISATION * _EXAMPLES_PER_STEP * model.weights
            optimizer.step([weight_grad, transition_grad])
        return model

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the entity spans of each text, decoding boundaries and kinds jointly."""
        spans_by_text = [[] for _ in texts]
        for window_batch in batched(_iter_text_windows(texts), _WINDOWS_PER_BATCH):
            text_indices, windows = zip(*window_batch)
            for text_index, spans in zip(
                text_indices, self._best_spans(Tokens.of(windows))
            ):
                spans_by_text[text_index] += spans
        return spans_by_text

    def _best_spans(self, tokens: Tokens) -> Iterator[list[Span]]:
        lengths, prev_labels, best_scores = self._viterbi(tokens)
        for first, stop in pairwise(tokens.offsets.tolist()):
            label, spans = best_scores[stop - 1].argmax(), []
            while stop > first:
                start = stop - int(lengths[stop - 1, label])
                if label:
                    bounds = int(tokens.starts[start]), int(tokens.ends[stop - 1])
                    spans.append(Span(PII_KINDS[label - 1], *bounds))
                stop, label = start, prev_labels[start, label]
            yield spans[::-1]

    def _viterbi(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi algorithm and return three arrays indexed by token and label.

        They hold the length of the best segment ending at the token, the label preceding the best
        segment starting at it, and the score of the best segmentation ending at it.
        """
        best_scores, entry_scores = np.zeros((2, len(tokens), NUM_LABELS))
        lengths, prev_labels = np.zeros((2, len(tokens), NUM_LABELS), np.uint8)
        for block in _iter_blocks(tokens, _TOKENS_PER_BLOCK):
            scores = self.scores(block)
            for step in block.steps():
                last = block.last[step]
                incoming = self._ways_in(tokens, best_scores, last)
                entry_scores[last], prev_labels[last] = incoming.max(
                    axis=1
                ), incoming.argmax(axis=1)
                path_scores = entry_scores[_segment_starts(last)] + scores[step]
                best_scores[last], lengths[last] = (
                    path_scores.max(axis=1),
                    path_scores.argmax(axis=1) + 1,
                )
        return lengths, prev_labels, best_scores

    def loss(self, batch: "Batch") -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its weight and transition gradients."""
        block = batch.block
        scores = self.scores(block)
        log_z, marginals, expected_transitions = self._expectations(
            batch.tokens, block, scores
        )
        errors = (marginals - batch.segments)[block.which, block.before]
        rows = self._rows(block.features)
        weight_grad = np.zeros_like(self.weights)
        for label in range(1, NUM_LABELS):
            feature_errors = errors[:, label].repeat(rows.shape[1])
            weight_grad[:, label] = np.bincount(
                rows.ravel(), feature_errors, len(self.weights)
            )
        weight_grad[-1] = 0
        gold_score = scores[batch.segments].sum() + np.sum(
            self.transitions * batch.transitions
        )
        return log_z - gold_score, weight_grad, expected_transitions - batch.transitions

    def _expectations(
        self, tokens: Tokens, block: Block, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm.

        Return the log partition function, the marginal probability of each labelled segment, and
        the expected count of each transition.
        """
        log_alpha, entry_scores, end_probs, start_probs = np.zeros(
            (4, len(tokens), NUM_LABELS)
        )
        step_probs = []
        for step in block.steps():
            last = block.last[step]
            entry_scores[last], label_probs = _logsumexp_and_softmax(
                self._ways_in(tokens, log_alpha, last)
            )
            log_alpha[last], length_probs = _logsumexp_and_softmax(
                entry_scores[_segment_starts(last)] + scores[step]
            )
            step_probs.append((step, label_probs, length_probs))
        log_z, end_probs[tokens.offsets[1:] - 1] = _logsumexp_and_softmax(
            log_alpha[tokens.offsets[1:] - 1]
        )
        marginals = np.zeros_like(scores)
        expected_transitions = np.zeros_like(self.transitions)
        for step, label_probs, length_probs in reversed(step_probs):
            last = block.last[step]
            max_length = tokens.place[last[0]] + 1
            marginals[step] = end_probs[last, None] * length_probs
            start_probs[_segment_starts(last)[:, :max_length]] += marginals[
                step, :max_length
            ]
            transition_probs = start_probs[last, None] * label_probs
            expected_transitions += transition_probs.sum(axis=0)
            if max_length > 1:
                end_probs[last - 1] = transition_probs.sum(axis=2)
        return log_z.sum(), marginals, expected_transitions

    def scores(self, block: Block) -> np.ndarray:
        """Return segment scores indexed by last token, segment length minus one, and label."""
        scores = np.full((len(block.last), MAX_TOKENS, NUM_LABELS), _IMPOSSIBLE_SCORE)
        feature_weights = (
            self.weights.take(rows, axis=0) for rows in self._rows(block.features).T
        )
        scores[block.which, block.before, 1:] = sum(feature_weights)[:, 1:]
        scores[:, 0, 0] = 0
        return scores

    def _rows(self, features: np.ndarray) -> np.ndarray:
        rows = self.features.get_indexer(features.ravel())
        return np.where(rows < 0, len(self.features), rows).reshape(features.shape)

    def _ways_in(
        self, tokens: Tokens, scores: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return incoming path scores at each segment start, by previous and current label."""
        if tokens.place[starts[0]]:
            return scores[starts - 1, :, None] + self.transitions
        initial_scores = np.full(
            (len(starts), NUM_LABELS, NUM_LABELS), _IMPOSSIBLE_SCORE
        )
        initial_scores[:, 0] = self.transitions[0]
        return initial_scores


class Batch(NamedTuple):
    """Tokenized examples with a mask of gold `segments` and counts of gold `transitions`."""

    tokens: Tokens
    block: Block
    segments: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> "Batch | None":
        """Build a training batch, or return None if no example contains a PII cue."""
        if not (
            indexed_windows := list(_iter_text_windows([text for text, _ in examples]))
        ):
            return None
        text_indices, windows = zip(*indexed_windows)
        tokens = Tokens.of(windows)
        [block] = _iter_blocks(tokens, len(tokens))
        token_to_row = np.argsort(block.last)
        is_candidate = np.zeros((len(tokens), MAX_TOKENS), bool)
        is_candidate[block.which, block.before] = True
        segments = np.zeros((len(tokens), MAX_TOKENS, NUM_LABELS), bool)
        transitions = np.zeros((NUM_LABELS, NUM_LABELS))
        for text_index, (first, stop) in zip(
            text_indices, pairwise(tokens.offsets.tolist())
        ):
            span_by_start = {span.start: span for span in examples[text_index][1]}
            token_by_end = dict(
                zip(tokens.ends[first:stop].tolist(), range(first, stop))
            )
            prev_label = 0
            while first < stop:
                last, label = first, 0
                if span := span_by_start.get(tokens.starts[first]):
                    end = token_by_end.get(span.end, -1)
                    if (
                        0 <= end - first < MAX_TOKENS
                        and is_candidate[token_to_row[end], end - first]
                    ):
                        last, label = end, PII_KINDS.index(span.kind) + 1
                segments[token_to_row[last], last - first, label] = True
                transitions[prev_label, label] += 1
                first, prev_label = last + 1, label
        return cls(tokens, block, segments, transitions)


def _select_informative_features(batches: Sequence[Batch]) -> pd.Index:
    """Select features that are frequent or occur in a gold entity. Most features occur only once."""
    all_features = [np.zeros(0, np.uint64)]
    entity_features = []
    for _, block, segments, _ in batches:
        all_features.append(block.features.ravel())
        is_entity = segments[block.which, block.before, 1:].any(axis=1)
        entity_features.append(block.features[is_entity].ravel())
    features, counts = np.unique(np.concatenate(all_features), return_counts=True)
    return pd.Index(
        np.concatenate([features[counts >= _MIN_FEATURE_COUNT], *entity_features])
    ).unique()


def _iter_text_windows(
    texts: Sequence[str],
) -> Iterator[tuple[int, tuple[str, int, int]]]:
    """Yield `(text_index, (text, start, end))` for each candidate window."""
    return (
        (i, (text, *bounds))
        for i, text in enumerate(texts)
        for bounds in find_candidate_windows(text)
    )


def _iter_blocks(tokens: Tokens, block_size: int) -> Iterator[Block]:
    position_order = np.argsort(tokens.place, kind="stable")
    offsets = ragged.offsets_of(np.bincount(tokens.place))
    for steps in ragged.bounded_slices(offsets, block_size):
        step_offsets = offsets[steps.start : steps.stop + 1]
        last = position_order[step_offsets[0] : step_offsets[-1]]
        yield Block(last, step_offsets - step_offsets[0], *tokens.candidates(last))


def _segment_starts(last: np.ndarray) -> np.ndarray:
    return np.maximum(last[:, None] - np.arange(MAX_TOKENS), 0)


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of `scores` along axis 1."""
    max_score = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_score, -60))
    total = exp_scores.sum(axis=1, keepdims=True)
    return (max_score + np.log(total))[:, 0], exp_scores / total
