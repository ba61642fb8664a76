"""Candidate PII segment generation and segment-level feature extraction.

A token is an alphanumeric sequence or any other single non-whitespace character. A candidate
segment has at most `MAX_TOKENS` tokens and `MAX_CHARS` characters, stays within one line, and
contains a cue: a digit or an at sign, possibly obfuscated as in `[at]`. Tokens far from any cue
therefore cannot be part of an entity, so only the windows around cues need decoding.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash

from chartlake.llm import ragged
from chartlake.llm.ngrams import mix_hash

MAX_TOKENS = 16
MAX_CHARS = 96
CUE_PATTERN = r"[0-9@]|[\[(](?:at|AT)[\])]"

_CONTEXT_CHARS = 24
_TOKEN_REGEX = re.compile(r"[\[(](?:at|AT|dot|DOT)[\])]|[^\W_]+|\S")
_CUE_REGEX = re.compile(f"(?:{CUE_PATTERN})+")
# Match hexadecimal strings and IBAN prefixes, respectively.
_CODE_REGEXES = (re.compile("[0-9a-f]+$"), re.compile("[A-Z]{2}[0-9]{2}"))
_AT_SIGNS = ("@", "[at]", "(at)")
_DOTS = (".", "[dot]", "(dot)")


def find_candidate_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges covering all candidate segments, plus a few words of context."""
    radius = MAX_CHARS + _CONTEXT_CHARS
    start = end = None
    for cue in _CUE_REGEX.finditer(text):
        left = max(cue.start() - radius, 0)
        right = min(cue.end() + radius, len(text))
        left = max(left, text.rfind("\n", left, cue.start()) + 1)
        line_end = text.find("\n", cue.end(), right)
        if end is None or left > end:
            if end is not None:
                yield start, end
            start = left
        end = right if line_end < 0 else line_end
    if end is not None:
        yield start, end


class TokenFeatures(NamedTuple):
    """Per-token features. The first three are hashes; the rest can be summed over a segment.

    The last two are the token's contribution to a Luhn checksum when it is followed by an even or
    odd number of digits, respectively.
    """

    word: int
    shape: int
    rough_shape: int
    cues: int
    digits: int
    words: int
    at_signs: int
    dots: int
    over_255: int
    luhn_even: int
    luhn_odd: int


def _extract_token_features(token: str) -> TokenFeatures:
    lower = token.lower()
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", token))]
    is_number = len(digits) == len(token)
    if is_number:
        rough, fine = "9", str(min(len(token), 20))
    elif token.isalpha():
        rough, fine = "a", ""
    elif token.isalnum():
        rough = "a9"
        fine = f"{len(token).bit_length()} {[bool(regex.match(token)) for regex in _CODE_REGEXES]}"
    else:
        rough, fine = (
            "@" if lower in _AT_SIGNS else "." if lower in _DOTS else token
        ), ""
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits]
    return TokenFeatures(
        *(
            xxhash.xxh32_intdigest(feature)
            for feature in (lower, f"{rough} {fine}", rough)
        ),
        cues=bool(digits) or rough == "@",
        digits=len(digits),
        words=rough == "a",
        at_signs=rough == "@",
        dots=rough == ".",
        over_255=is_number and (len(token) > 3 or int(token) > 255),
        luhn_even=sum(digits[::2] + doubled[1::2]),
        luhn_odd=sum(doubled[::2] + digits[1::2]),
    )


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of several windows, stored as one array per feature."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    traits: TokenFeatures

    @classmethod
    def of(cls, windows: Sequence[tuple[str, int, int]]) -> "Tokens":
        """Tokenize windows given as `(text, start, end)` tuples."""
        matches = [list(_TOKEN_REGEX.finditer(*window)) for window in windows]
        flat_matches = [match for window_matches in matches for match in window_matches]
        codes, unique_tokens = pd.factorize(
            np.array([match[0] for match in flat_matches], object)
        )
        features = np.array(
            list(map(_extract_token_features, unique_tokens)), np.int64
        ).reshape(-1, len(TokenFeatures._fields))
        spans = np.array([match.span() for match in flat_matches], np.int64).reshape(
            -1, 2
        )
        return cls(
            ragged.offsets_of(list(map(len, matches))),
            *spans.T,
            TokenFeatures(*features.T[:, codes]),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def place(self) -> np.ndarray:
        """The index of each token within its window."""
        return ragged.local_indices(self.offsets)

    def candidates(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate segments ending at the tokens in `last`, and their hashed features.

        Each segment is identified by an index into `last` and its length in tokens minus one.
        """
        first = last[:, None] - np.minimum(
            np.arange(MAX_TOKENS), self.place[last, None]
        )
        end_indices, lookback = np.nonzero(
            (np.arange(MAX_TOKENS) <= self.place[last, None])
            & (self.ends[last, None] - self.starts[first] <= MAX_CHARS)
            & (self._totals.cues[last + 1, None] > self._totals.cues[first])
        )
        shape_hashes = [
            self._spelling(shapes, first)[end_indices, lookback]
            for shapes in (self.traits.shape, self.traits.rough_shape)
        ]
        templates = [
            *zip(shape_hashes),
            *self._templates(last[end_indices] - lookback, last[end_indices]),
        ]
        features = np.empty((len(end_indices), len(templates)), np.uint64)
        for template_id, components in enumerate(templates):
            hashes = np.full(len(end_indices), template_id << 56, np.uint64)
            for component in components:
                hashes = mix_hash(hashes, component.astype(np.uint64))
            features[:, template_id] = hashes
        return end_indices, lookback, features

    def _spelling(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hash each segment's token shapes and internal gaps incrementally, from right to left."""
        hashes = (2 * shapes[first] + self._gap_after[first]).astype(np.uint64)
        hashes[:, 0] = mix_hash(hashes[:, 0] >> np.uint64(1), np.uint64(0))
        for lookback in range(1, MAX_TOKENS):
            hashes[:, lookback] = mix_hash(hashes[:, lookback - 1], hashes[:, lookback])
        return hashes

    def _templates(
        self, first: np.ndarray, last: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        totals = TokenFeatures(*(sums[last + 1] - sums[first] for sums in self._totals))
        shape = self.traits.shape
        rough_shape = self.traits.rough_shape
        n_words = np.minimum(totals.words, 4)
        n_gaps = np.minimum(self._gaps_before[last] - self._gaps_before[first], 4)
        n_digits = np.minimum(totals.digits, 24)
        parity = self._totals.digits[last + 1] % 2
        luhn_valid = (
            self._luhn_sums[parity, last + 1] - self._luhn_sums[parity, first]
        ) % 10 == 0
        return [
            (np.minimum(totals.cues, 9),),
            (n_digits, n_words > 0, luhn_valid & (n_digits >= 13)),
            ((n_digits >= 13) & (n_digits <= 19), n_words > 0, luhn_valid),
            (np.minimum(totals.at_signs, 2), totals.dots > 0, n_gaps > 0),
            (n_words, n_gaps),
            (
                totals.over_255 > 0,
                np.minimum(totals.dots, 4),
                np.minimum(totals.cues, 5),
            ),
            (shape[first],),
            (shape[last],),
            (rough_shape[first], *self._neighbours(first, -1)),
            (rough_shape[last], *self._neighbours(last, 1)),
            (self._loose_word(first, last, self._gap_after[first]),),
            (self._loose_word(last, first, self._gap_after[last - 1]),),
            (self._word_before[first],),
        ]

    def _loose_word(
        self, boundary: np.ndarray, opposite: np.ndarray, has_gap: np.ndarray
    ) -> np.ndarray:
        """Return the next inner token's shape if the boundary is a gap-separated word, else 0."""
        inner_shape = self.traits.rough_shape[boundary + np.sign(opposite - boundary)]
        return np.where((self.traits.words[boundary] > 0) & has_gap, inner_shape, 0)

    def _neighbours(self, boundary: np.ndarray, direction: int) -> list[np.ndarray]:
        """Return the shapes of the next two tokens in `direction`, or 0 once a gap is reached."""
        shapes, is_contiguous = [], True
        for _ in range(2):
            is_contiguous = (
                is_contiguous & ~self._gap_after[boundary + min(direction, 0)]
            )
            boundary = boundary + direction * is_contiguous
            shapes.append(self.traits.rough_shape[boundary] * is_contiguous)
        return shapes

    @cached_property
    def _gap_after(self) -> np.ndarray:
        has_gap = self.ends != np.roll(self.starts, -1)
        return has_gap | (np.roll(self.place, -1) == 0)

    @cached_property
    def _gaps_before(self) -> np.ndarray:
        return ragged.offsets_of(self._gap_after)

    @cached_property
    def _totals(self) -> TokenFeatures:
        return TokenFeatures(*map(ragged.offsets_of, self.traits))

    @cached_property
    def _luhn_sums(self) -> np.ndarray:
        """Luhn prefix sums for segments ending at an even or odd cumulative digit count."""
        digit_parity = self._totals.digits[1:] % 2
        terms = (self.traits.luhn_even, self.traits.luhn_odd)
        return np.stack(
            [
                ragged.offsets_of(np.where(digit_parity == parity, *terms))
                for parity in (0, 1)
            ]
        )

    @cached_property
    def _word_before(self) -> np.ndarray:
        """The hash of the nearest word among the three tokens before each token, or 0 if none."""
        word_hashes = np.zeros(len(self), np.int64)
        for distance in (3, 2, 1):
            is_word = (np.roll(self.traits.words, distance) > 0) & (
                self.place >= distance
            )
            word_hashes = np.where(
                is_word, np.roll(self.traits.word, distance), word_hashes
            )
        return word_hashes
