"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.

Every stage can also run standalone. Each processes texts of any length without truncation, passes
through nulls in other columns, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.exact_dedup import drop_exact_duplicates
from chartlake.llm.jaccard.join import drop_near_duplicates
from chartlake.llm.packing.sequences import pack_documents
from chartlake.llm.pii.detection import redact_pii, train_span_model
from chartlake.llm.plans import load_byte_pair_encoder, read_corpus_table
from chartlake.llm.quality import drop_low_quality, train_quality_model
from chartlake.llm.tokens import with_checksum
from chartlake.scratch import materialize, temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a classifier trained on the `labels` table.

    Null, empty and very short texts are dropped. Duplicate rows are all kept or all dropped.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest ID.

    Null, empty and blank texts are treated as equal. Duplicate rows are reduced to one, and null
    IDs sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are connected when their five-word shingles have a Jaccard similarity of at least 80%.
    Null, empty and blank texts never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    masked_df = redact_pii(docs, train_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, checksum and position in a sequence.

    A null or empty text encodes to just the end-of-text token. Duplicate rows are each packed.
    """
    encoder = load_byte_pair_encoder()
    return with_checksum(pack_documents(docs, encoder), encoder.dtype).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    Outputs are written to the shared checkpoint directory. All but the last are deleted at the end.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir / name)
        return materialize(final_stage(spark, docs, sf_dir))
