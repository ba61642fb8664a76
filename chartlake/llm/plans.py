"""Entry points that take `(spark, data_dir)` and run the operators with production settings.

The data directory contains `documents.parquet` and, for quality scoring, `labels.parquet`.
Vocabulary files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.exact_dedup import find_exact_duplicates
from chartlake.llm.jaccard.join import find_similar_groups
from chartlake.llm.language import identify_languages, train_language_model
from chartlake.llm.packing.sequences import pack_documents
from chartlake.llm.pieces.codec import encode_texts
from chartlake.llm.pieces.transducer import PieceTransducer
from chartlake.llm.pieces.vocabulary import read_vocabulary
from chartlake.llm.pii.detection import detect_pii, train_span_model
from chartlake.llm.pii.patterns import PATTERN_KINDS
from chartlake.llm.quality import score_quality, train_quality_model
from chartlake.llm.token_files import read_token_files, write_token_files
from chartlake.llm.tokens import DocumentEncoder, with_checksum
from chartlake.scratch import scratch_folder
from chartlake.sources.storage import Location

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
END_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_byte_pair_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    return DocumentEncoder(get_vocabulary_path(BYTE_PAIR_FILE, tokenizer_dir), END_ID)


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def write_and_report_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    encoder = load_byte_pair_encoder(tokenizer_dir)
    folder = scratch_folder(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir), encoder, folder)
    stored_tokens = read_token_files(folder, dtype="<u4")
    return stored_tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def report_sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    vocabulary = read_vocabulary(
        get_vocabulary_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    encoded = encode_texts(
        read_corpus_table(spark, data_dir), PieceTransducer(vocabulary)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trips")


def report_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, with a threshold of 0.8."""
    return find_similar_groups(read_corpus_table(spark, data_dir))


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and probability, and whether it passes the filter."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""
    documents = read_corpus_table(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(pattern_matches, lambda span: span.kind == kind)
        return F.size(kind_matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detect_pii(documents, train_span_model(documents)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training as a test set."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def report_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    encoder = load_byte_pair_encoder(tokenizer_dir)
    pieces = pack_documents(read_corpus_table(spark, data_dir), encoder)
    return with_checksum(pieces, encoder.dtype).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
