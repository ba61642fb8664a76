import zlib
from dataclasses import replace

import numpy as np
import pytest

from chartlake.llm import plans
from chartlake.llm.language import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    identify_languages,
    train_language_model,
    init_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_extra_columns,
)

# Three synthetic languages built from the same syllables: unchanged, reversed and in Greek letters.
LANGUAGE_TRANSFORMS = {
    "aa": lambda text: text,
    "bb": lambda text: text[::-1],
    "cc": lambda text: text.translate(
        str.maketrans("badekilomunprst", "βαδεκιλομυνπρστ")
    ),
}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def training_rows():
    languages = list(LANGUAGE_TRANSFORMS)
    rows = [
        (n, LANGUAGE_TRANSFORMS[lang := languages[n % 3]](generate_text(n, 60)), lang)
        for n in range(90)
    ]
    return [
        *rows,
        (90, None, "dd"),
        (91, "12 34", "ee"),
        (92, generate_text(92, 60), None),
        rows[0],
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(create_labelled_df(spark, training_rows), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    small_model = init_language_model(["aa", "bb", "cc"], 2, rng)
    arrays = {
        name: value for name, value in vars(small_model).items() if name != "languages"
    }
    small_model = replace(
        small_model, **{name: value.astype(float) for name, value in arrays.items()}
    )
    windows = rng.integers(256, size=(5, WINDOW_BYTES + max(FILTER_WIDTHS) - 1))
    labels = rng.integers(3, size=5)
    loss, gradients = small_model.loss(windows, labels)
    for parameter, gradient in zip(small_model.parameters, gradients, strict=True):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        parameter += perturbation
        expected = (gradient * perturbation).sum()
        assert small_model.loss(windows, labels)[0] - loss == pytest.approx(
            expected, 1e-3
        )
        parameter -= perturbation


def test_training_is_deterministic_and_skips_unusable_rows(spark, model, training_rows):
    assert model.languages == ["aa", "bb", "cc"]
    retrained = train_language_model(
        create_labelled_df(spark, training_rows[::-1]).repartition(5), steps=150
    )
    assert all(map(np.array_equal, model.parameters, retrained.parameters))


def test_training_sample_includes_rare_languages(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id = 7, 'rare', 'common') AS lang"
    )
    model = train_language_model(df, max_rows=30, rows_per_language=10, steps=1)
    assert model.languages == ["common", "rare"]


def test_prediction_uses_full_text_and_ignores_existing_label(spark, model):
    mixed_text = (
        generate_text(200, 2000)
        + " "
        + LANGUAGE_TRANSFORMS["bb"](generate_text(201, 6000))
    )
    rows = [
        (1, mixed_text, "aa"),
        (2, generate_text(202, 8).upper(), "cc"),
        (3, LANGUAGE_TRANSFORMS["cc"]("balo"), None),
    ]
    predictions = sorted(
        identify_languages(create_labelled_df(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == ["bb", "aa", "cc"]
    assert predictions[0].score == pytest.approx(0.75, abs=0.03)


def test_edge_case_rows(spark, model):
    df = with_extra_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, "12 🙂 !")]), "SCORE", "lang_pred"
    )
    predictions = identify_languages(df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGE_TRANSFORMS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_training_and_inference_input(spark, model):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_plan_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    predictions = (
        plans.languages(spark, sample_dir).join(sample_documents, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )
