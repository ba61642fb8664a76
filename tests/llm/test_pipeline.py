"""All documents and email addresses in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_extra_columns,
)


def junk(seed):
    return generate_text(seed, 80).replace(" ", "$$$ ")


def write_corpus_folder(spark, folder, rows, labels):
    documents_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(str(folder / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_pipeline_filters_deduplicates_and_redacts_before_packing(
    spark, tmp_path, tokenizer_dir
):
    clean_texts = {n: generate_text(n, 150) for n in range(30)}
    rows = [
        *clean_texts.items(),
        *((n, junk(n)) for n in range(100, 125)),
        (200, None),
        (201, "too short"),
        (202, clean_texts[1].replace(" ", "\n")),
        (203, clean_texts[2] + " and more"),
        (204, f"{generate_text(204, 70)} ann@mail.test {generate_text(205, 70)}"),
        (3, clean_texts[3]),
    ]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 120)]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, rows, labels)
    )
    actual = {}
    for piece in pieces_df.orderBy("start").collect():
        actual.setdefault(piece.doc_id, []).extend(unpack_token_ids(piece.ids))
    expected = {
        **clean_texts,
        204: f"{generate_text(204, 70)} [EMAIL] {generate_text(205, 70)}",
    }
    assert actual == {
        doc_id: get_reference_token_ids(text) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [("quality_rules", 1), ("exact_dedup", 11), ("jaccard_join", 14), ("pii", 15)],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, tmp_path, name, kept):
    df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "digest", "spans", "label"
    )
    df = df.withColumn("lang", F.lit(None).cast("string"))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, df, write_corpus_folder(spark, tmp_path, [], [])
    )
    assert result_df.dtypes == df.dtypes
    assert result_df.count() == kept


def test_packing_stage_handles_edge_case_rows(spark, tokenizer_dir):
    df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "ids_crc32", "start"
    )
    pieces = corpus_pipeline.pack_sequences(spark, df, "").select("length").collect()
    assert sum(length for (length,) in pieces) == sum(
        len(get_reference_token_ids(t)) for _, t in EDGE_CASE_ROWS
    )


def test_redaction_updates_n_chars(spark):
    df = documents(spark, [(1, "to ann@mail.test")]).withColumn("n_chars", F.lit(16))
    [row] = corpus_pipeline.mask_personal_data(spark, df, "").collect()
    assert tuple(row) == (1, "to [EMAIL]", 10)


def test_empty_input(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [], [])
    ).isEmpty()
