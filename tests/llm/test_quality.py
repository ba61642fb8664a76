import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from chartlake.llm import plans, ragged
from chartlake.llm.documents import collect_labelled_sample
from chartlake.llm.logistic import HASH_BITS, Features, LogisticModel
from chartlake.llm.ngrams import ngram_hashes
from chartlake.llm.quality import (
    QualityThresholds,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_extra_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ZERO_WEIGHT_MODEL = LogisticModel(np.zeros(2**HASH_BITS, np.float32), 0.0)


def compute_reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_metrics_match_hand_computed_values(spark):
    df = documents(spark, [(1, "a b ç\n \na b ç\n \n#x| a b")])
    [row] = score_quality(df, ZERO_WEIGHT_MODEL).collect()
    assert [row[name] for name in METRIC_COLUMNS] == [9, 11, 2, 1, 6]


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = Random(11)
    alphabet = [
        "a",
        "b",
        "é",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x1c",
        "\x85",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(alphabet, k=n % 60))) for n in range(1000)
    ]
    df = with_extra_columns(documents(spark, rows), "n_words", "KEPT")
    scored_rows = score_quality(df, ZERO_WEIGHT_MODEL).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert [row[name] for name in METRIC_COLUMNS] == compute_reference_metrics(
            row.text or ""
        )
        assert row.kept == (not row.base_failed) == (row.n_words > 100)


def test_quality_thresholds_at_boundary_values(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(["a"] * num_repeated + [f"w{n}" for n in range(num_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    df = with_extra_columns(documents(spark, list(enumerate(texts))), "kept")
    filtered_df = drop_low_quality(df, ZERO_WEIGHT_MODEL)
    assert filtered_df.columns == df.columns
    assert sorted((row.doc_id, row.kept) for row in filtered_df.collect()) == [
        (1, "mine"),
        (2, "mine"),
    ]
    assert drop_low_quality(
        df, ZERO_WEIGHT_MODEL, QualityThresholds(min_probability=0.6)
    ).isEmpty()


def test_model_generalizes_to_held_out_documents(spark, sample_dir, sample_documents):
    labels_df = plans.read_corpus_table(spark, sample_dir, "labels")
    model = train_quality_model(sample_documents, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = score_quality(
        sample_documents.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    y_true, y_prob = np.array(
        held_out_df.select("quality", "quality_probability").collect()
    ).T
    assert (y_prob[y_true == 1] >= 0.5).mean() >= 0.98
    assert (y_prob[y_true == 0] < 0.5).mean() >= 0.8
    assert np.mean((y_prob - y_true) ** 2) < 0.25 * y_true.var()


def test_calibration_corrects_overconfident_model():
    rng = np.random.default_rng(0)
    symbols = rng.integers(2, size=4000, dtype=np.uint64)
    offsets = ragged.offsets_of([1] * 4000)
    features = Features.of([(ngram_hashes(symbols, offsets, 1), offsets)])
    overconfident_model = LogisticModel.fit(
        [features], symbols.astype(float), penalty=0.01
    )
    noisy_labels = (rng.random(4000) < np.where(symbols, 0.8, 0.3)).astype(float)
    assert overconfident_model.probabilities(features)[symbols == 1].min() > 0.99
    calibrated_probs = overconfident_model.calibrated(
        [features], noisy_labels
    ).probabilities(features)
    assert calibrated_probs == pytest.approx(np.where(symbols, 0.8, 0.3), abs=0.03)


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, None), (99, 0)], [(1, 1), (1, 1), (2, 1)]]
)
def test_model_trained_without_negative_examples_drops_no_rows(spark, labels):
    df = documents(spark, [(n, generate_text(n, 80)) for n in range(5)])
    model = train_quality_model(df, create_labels_df(spark, labels))
    assert drop_low_quality(df, model).count() == 5


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [(n, f"{n:010d}") for n in range(200)]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS label")
    sample = collect_labelled_sample(
        documents(spark, rows), labels_df, max_rows=30, max_bytes=1000
    )
    assert len(sample) == 30
    assert (
        collect_labelled_sample(
            documents(spark, rows * 2, 5), labels_df, 30, max_bytes=105
        )
        == sample[:10]
    )


def test_training_sample_is_deduplicated_by_doc_id(spark):
    df = documents(spark, [(1, f"text {n}") for n in range(500)])
    sample = collect_labelled_sample(
        df, df.selectExpr("doc_id", "1 AS label"), 30, 1000
    )
    assert sample["text"].to_pylist() == ["text 0"]


def test_empty_input(spark):
    df = documents(spark, [])
    assert score_quality(
        df, train_quality_model(df, create_labels_df(spark, []))
    ).isEmpty()


def test_report_rejects_documents_that_fail_quality_rules(spark, sample_dir):
    scored_rows = plans.report_quality_scores(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in scored_rows)
    assert 0.7 < np.mean([row.kept for row in scored_rows]) < 0.9
