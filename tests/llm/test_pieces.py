from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chartlake.llm import plans, ragged
from chartlake.llm.pieces.codec import decode_ids, encode_texts
from chartlake.llm.pieces.transducer import PieceTransducer
from chartlake.llm.pieces.vocabulary import WORD_BOUNDARY_MARKER, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, with_extra_columns


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return plans.get_vocabulary_path(plans.SENTENCE_PIECE_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture
def transducer(model_file):
    return PieceTransducer(read_vocabulary(model_file))


def encode(transducer, texts):
    ids, offsets = transducer.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def decode(transducer, id_lists):
    flat_ids = np.array([token_id for ids in id_lists for token_id in ids], int)
    return transducer.decode(flat_ids, ragged.offsets_of(list(map(len, id_lists))))


def build_synthetic_model(model_type, remove_extra_whitespaces, add_dummy_prefix):
    """Build a small SentencePiece model with random scores and no byte fallback."""
    rng = Random(4)
    model = ModelProto()
    model.trainer_spec.model_type = model_type
    model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    model.normalizer_spec.add_dummy_prefix = add_dummy_prefix
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    subwords = {
        rng.choice(["", WORD_BOUNDARY_MARKER])
        + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    for piece in sorted(subwords | {*"abc", WORD_BOUNDARY_MARKER}):
        model.pieces.add(piece=piece, score=-rng.randrange(1, 4096) / 256)
    return model


def test_encode_matches_sentencepiece(transducer, library):
    rng = Random(5)
    pieces = [
        library.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
        for token_id in range(32_000)
    ]
    fragments = [
        " ",
        "  ",
        " " * 9,
        "\n",
        "\t",
        WORD_BOUNDARY_MARKER,
        "🫠",
        "\0",
        "=",
        "-",
        "a",
        "</s>",
    ]
    texts = [
        "".join(rng.choices(choices, k=rng.randrange(10)))
        for choices in (pieces, fragments, pieces[259:2000] + fragments * 40)
        for _ in range(2000)
    ]
    assert encode(transducer, texts) == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(transducer, library):
    rng = Random(6)
    choices = [0, 28705, 259, 272, *range(3, 400, 3)]
    id_lists = [[1, *rng.choices(choices, k=rng.randrange(7)), 2] for _ in range(3000)]
    assert decode(transducer, id_lists) == library.decode(id_lists)


@pytest.mark.parametrize("adds_prefix", [False, True])
@pytest.mark.parametrize("squeezes", [False, True])
@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_model_variants_match_sentencepiece(
    tmp_path, model_type, squeezes, adds_prefix
):
    model_path = tmp_path / "made_up.model"
    model_path.write_bytes(
        build_synthetic_model(model_type, squeezes, adds_prefix).SerializeToString()
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    rng = Random(7)
    alphabet = "aaabbbccc   é?" + WORD_BOUNDARY_MARKER
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2000)]
    transducer = PieceTransducer(read_vocabulary(model_path))
    expected = processor.encode(texts)
    assert encode(transducer, texts) == expected
    assert decode(transducer, expected) == [processor.decode(ids) for ids in expected]


@pytest.mark.parametrize("squeezes", [False, True])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_applies_charsmap_normalization_before_encoding(
    tmp_path, model_file, rules, squeezes
):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    normalizer = SentencePieceNormalizer(rule_name=rules)
    normalizer_proto = ModelProto.FromString(normalizer.serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_proto.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    model_path = tmp_path / "normalizing.model"
    model_path.write_bytes(model.SerializeToString())
    alphabet = [*"aeA  \t\n\1ﬁ½Ａｶﾞ¨ß㈱🙂"]
    alphabet += map(chr, (0xA0, 0x301, 0x323, 0x1100, 0x1161, 0x200B, 0xFDFA))
    rng = Random(8)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert encode(PieceTransducer(read_vocabulary(model_path)), texts) == expected


def test_rejects_model_with_user_defined_pieces(tmp_path):
    model = build_synthetic_model(TrainerSpec.UNIGRAM, True, True)
    model.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "made_up.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        read_vocabulary(tmp_path / "made_up.model")


def test_edge_case_rows_round_trip(spark, transducer, library):
    df = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "ids", "N_TOKENS")
    encoded_df = encode_texts(df, transducer)
    for row in encoded_df.collect():
        assert row.ids == library.encode(row.text or "")
        assert (row.n_tokens, row.round_trips, row["a.b"]) == (
            len(row.ids),
            True,
            "mine",
        )
    decoded_df = decode_ids(encoded_df.select("doc_id", "ids"), transducer).select(
        "doc_id", "text"
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (n, text or "") for n, text in EDGE_CASE_ROWS
    )


def test_text_with_word_boundary_marker_is_flagged_as_lossy(spark, transducer):
    df = documents(spark, [(1, f"a{WORD_BOUNDARY_MARKER}b")])
    assert not encode_texts(df, transducer).first().round_trips


def test_decode_handles_null_empty_and_out_of_range_ids(spark, transducer, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids array<long>"
    )
    texts = [row.text for row in decode_ids(df, transducer).collect()]
    assert texts == ["", "", library.decode([0, 0, 0])]


def test_empty_input(spark, transducer):
    assert decode_ids(
        encode_texts(documents(spark, []), transducer), transducer
    ).isEmpty()


def test_report_matches_sentencepiece(spark, sample_dir, sample_documents, library):
    expected = {
        row.doc_id: library.encode(row.text) for row in sample_documents.collect()
    }
    actual = (
        plans.report_sentence_piece_ids(spark, sample_dir)
        .filter("round_trips")
        .collect()
    )
    assert {row.doc_id: row.ids for row in actual} == expected
