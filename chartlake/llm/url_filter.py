"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.arguments import check_choice
from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns, slice_by_size
from chartlake.llm.documents import sanitize_text
from chartlake.llm.logistic import Features, LogisticModel
from chartlake.llm.ngrams import mix_hash, ngram_hashes

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDERS = (3, 4, 5)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_REG_PARAM = 0.1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        check_choice("verdict", self.verdict, (ALLOW, BLOCK))

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(labelled_urls: DataFrame, max_rows: int = 20_000) -> LogisticModel:
    """Train a classifier to predict block probability, given `url` and `verdict` columns.

    Samples at most `max_rows` distinct rows by hash. Verdicts other than `allow` and `block` are
    ignored; with no training rows, the model always predicts 0.5.
    """
    sample = (
        _with_host_and_path(labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)))
        .select(
            _format_address().alias("address"),
            (F.col("verdict") == BLOCK).alias("blocked"),
        )
        .distinct()
        .orderBy(F.xxhash64("address"), "blocked")
        .limit(max_rows)
        .toArrow()
    )
    addresses = sample["address"].combine_chunks()
    features = [
        _extract_features(addresses[chunk]) for chunk in slice_by_size(addresses)
    ]
    return LogisticModel.fit(
        features, sample["blocked"].to_numpy().astype(float), _REG_PARAM
    )


def classify_urls(
    pages: DataFrame,
    model: LogisticModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding or replacing the following columns.

    - `host`: the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.
    - `path`: the text after the host up to `?` or `#`.
    - `block_probability`: the classifier's prediction from host and path n-grams.
    - `rule`: the longest matching rule, or null. Block rules take precedence on ties.
    - `verdict`: the rule's verdict or, without one, `block` if the probability exceeds `threshold`.

    URLs that are null, empty or missing `://` are classified with an empty host and path. Long URLs
    are not truncated. Rows are classified independently without a shuffle, so duplicates and host
    skew have no effect, and empty input gives empty output.
    """

    def score(addresses: pa.Array) -> dict:
        return {"block_probability": model.probabilities(_extract_features(addresses))}

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    rule_names = [F.when(condition, rule.name) for condition, rule in rule_conditions]
    rule_verdicts = [
        F.when(condition, rule.verdict) for condition, rule in rule_conditions
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return add_computed_columns(
        _with_host_and_path(pages), _format_address(), score, "block_probability double"
    ).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lower_host, "path": path})


def _format_address() -> Column:
    """Format the address as `#host#?#path#`. Neither delimiter can occur in a host or path."""
    return F.concat(F.lit("#"), "host", F.lit("#?#"), "path", F.lit("#"))


def _extract_features(addresses: pa.Array) -> Features:
    """Extract character n-grams, hashing host and path n-grams into different buckets."""
    parts = pc.split_pattern(pc.ascii_lower(addresses), "?")
    code_points = [
        ragged.code_points(pc.list_element(parts, part_index)) for part_index in (0, 1)
    ]
    return Features.of(
        (mix_hash(ngram_hashes(points, offsets, n), np.uint64(part_index)), offsets)
        for part_index, (points, offsets) in enumerate(code_points)
        for n in NGRAM_ORDERS
    )
