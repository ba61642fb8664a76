"""All addresses, numbers and secrets in this module are synthetic test data."""

import hashlib
import re
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from chartlake.llm import plans
from chartlake.llm.pii.crf import NUM_LABELS, Batch
from chartlake.llm.pii.detection import detect_pii, redact_pii, train_span_model
from chartlake.llm.pii.examples import generate_synthetic_examples
from chartlake.llm.pii.patterns import PII_KINDS, Span, pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_extra_columns,
)


def find_reference_matches(text):
    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield Span(kind, *match.span())


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        documents(spark, [(n, generate_text(n, 200)) for n in range(30)])
    )


@pytest.fixture
def random_model(model):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, model.weights.shape)
    weights[-1] = 0
    return replace(
        model, weights=weights, transitions=rng.normal(size=(NUM_LABELS, NUM_LABELS))
    )


def enumerate_labellings(model, batch):
    """Return the score and spans of every labelled segmentation of a single token sequence."""
    scores = model.scores(batch.block)
    tokens = batch.tokens

    def enumerate_from(first, prev_label):
        if first == len(tokens):
            yield 0.0, []
        for last in range(first, len(tokens)):
            for label in np.flatnonzero(scores[last, last - first] > -1e6):
                segment_score = (
                    scores[last, last - first, label]
                    + model.transitions[prev_label, label]
                )
                span = [
                    Span(PII_KINDS[label - 1], tokens.starts[first], tokens.ends[last])
                ]
                for suffix_score, suffix_spans in enumerate_from(last + 1, label):
                    yield segment_score + suffix_score, span[
                        : min(label, 1)
                    ] + suffix_spans

    return list(enumerate_from(0, 0))


def test_pattern_spans_match_reference_regexes():
    rng = Random(13)
    fragments = [
        *"a_@@...  -+()é019",
        "25",
        "300",
        "4111 1111",
        "11111111",
        "1.2.3",
        "x.y",
        "+49 30",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    actual = list(map(pattern_spans, texts))
    assert actual == [list(find_reference_matches(text)) for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 " + "7" * 10**6) == []
    )


@pytest.mark.parametrize("text", ["a 12-34 b", "x@y.z 7", "1 2 3 4 5"])
def test_crf_decoding_and_loss_match_brute_force(random_model, text):
    batch = Batch.of([(text, [])])
    labellings = enumerate_labellings(random_model, batch)
    assert random_model.find([text]) == [max(labellings)[1]]
    [no_pii_score] = [score for score, spans in labellings if not spans]
    log_partition = np.logaddexp.reduce([score for score, _ in labellings])
    assert random_model.loss(batch)[0] == pytest.approx(log_partition - no_pii_score)


def test_gradients_match_finite_differences(random_model):
    batch = Batch.of(generate_synthetic_examples([], 12))
    rng = np.random.default_rng(1)
    loss, *gradients = random_model.loss(batch)
    parameters = random_model.weights[:-1], random_model.transitions
    for parameter, gradient in zip(parameters, gradients):
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        expected = (gradient[: len(perturbation)] * perturbation).sum()
        assert random_model.loss(batch)[0] - loss == pytest.approx(expected, 1e-3)
        parameter -= perturbation


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples([generate_text(99, 5000, 10**6)], 5000)[
        4000:
    ]
    predictions = model.find([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(gold_spans))
        for spans, (_, gold_spans) in zip(predictions, examples)
    )
    assert true_positives > 0.97 * sum(map(len, predictions))
    assert true_positives > 0.97 * sum(len(gold_spans) for _, gold_spans in examples)


def test_model_detects_spans_missed_by_patterns(spark, model):
    text = "é🙂 call (030) 555-0199 or ann [at] mail [dot] test from 10.0.0.1, b@c.de"
    [row] = detect_pii(documents(spark, [(1, text)]), model).collect()
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in row.spans
    ] == [
        ("email", "ann [at] mail [dot] test", False),
        ("email", "b@c.de", True),
        ("ip", "10.0.0.1", True),
        ("phone", "(030) 555-0199", False),
    ]


def test_redaction_replaces_pii_and_preserves_lookalikes(spark, model):
    non_pii_text = (
        "On 2026-03-11 at 10:30 version 4.0.2 cost $12.50, order 4111111111111112 too."
    )
    cases = {
        non_pii_text: non_pii_text,
        "pay 4111 1111 1111 1111 now": "pay [CARD] now",
        "to 10.0.0.1@mail.test!": "to [EMAIL]!",
        f'so token = "{"0a1b2c3d" * 5}" then': 'so token = "[SECRET]" then',
        generate_text(0, 120_000)
        + " +1 (555) 555-0100": generate_text(0, 120_000)
        + " [PHONE]",
    }
    redacted_df = redact_pii(documents(spark, list(enumerate(cases))), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_edge_case_rows_are_unchanged(spark, model):
    df = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "masked", "spans")
    redacted_df = redact_pii(df, model)
    assert redacted_df.columns == df.columns
    assert sort_rows(redacted_df.collect()) == sort_rows(df.collect())
    assert [row.spans for row in detect_pii(df, model).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )


def test_detects_pii_at_end_of_long_line_with_many_candidates(model):
    text = "page 7 and " * 3000 + "SSN 078-05-1120"
    assert model.find([text]) == [[Span("ssn", len(text) - 11, len(text))]]


def test_empty_input(spark):
    df = documents(spark, [])
    assert detect_pii(df, train_span_model(df, planted=50)).isEmpty()


def test_report_has_all_pattern_matches_and_no_false_positives(
    spark, sample_dir, sample_documents
):
    model_detections = []
    for row in (
        plans.report_pii(spark, sample_dir).join(sample_documents, "doc_id").collect()
    ):
        matches = [
            ":".join(map(str, span)) for span in find_reference_matches(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(matches).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))
        for span in set(row.spans.split(",")) - {"", *matches}:
            kind, start, end = span.split(":")
            model_detections.append((kind, row.text[int(start) : int(end)]))
    assert model_detections
    for kind, value in model_detections:
        # The patterns miss a valid number when another number immediately follows it.
        matches_in_isolation = Span(kind, 0, len(value)) in find_reference_matches(
            value
        )
        assert matches_in_isolation or (
            kind == "secret" and re.fullmatch("[0-9a-f]{40}", value)
        )
