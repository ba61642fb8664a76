"""Parse a SentencePiece model file into plain Python and NumPy values."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class Vocabulary:
    """The pieces and normalization settings of a SentencePiece model.

    `ids` maps normal pieces to ids, with the word boundary marker replaced by a space. `scores`,
    `starts_word` and `surfaces` (the decoded bytes) are indexed by id. `byte_ids` is empty if byte
    fallback is disabled.
    """

    ids: dict[str, int]
    scores: np.ndarray
    surfaces: list[bytes]
    starts_word: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    is_byte_pair: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a unigram or BPE model, raising ValueError if it uses unsupported features."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    if unsupported := _find_unsupported_features(model):
        raise ValueError(
            f"{model_file} cannot be compiled: it has {' and '.join(unsupported)}"
        )
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = model.pieces
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(pieces)}
    normal_pieces = (piece.piece for piece in pieces if piece.type == _Piece.NORMAL)
    fallback_bytes = range(256 if trainer.byte_fallback else 0)
    return Vocabulary(
        ids={
            piece.replace(WORD_BOUNDARY_MARKER, " "): piece_to_id[piece]
            for piece in normal_pieces
        },
        scores=np.array([piece.score for piece in pieces]),
        surfaces=[_get_surface_form(piece, trainer.unk_surface) for piece in pieces],
        starts_word=np.array(
            [piece.piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces]
        ),
        unknown_id=[piece.type for piece in pieces].index(_Piece.UNKNOWN),
        byte_ids=np.array(
            [piece_to_id[f"<0x{byte:02X}>"] for byte in fallback_bytes], np.int32
        ),
        is_byte_pair=trainer.model_type == TrainerSpec.BPE,
        character_map=normalizer.precompiled_charsmap,
        adds_prefix=normalizer.add_dummy_prefix,
        squeezes_spaces=normalizer.remove_extra_whitespaces,
    )


def _find_unsupported_features(model: ModelProto) -> list[str]:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = {piece.type for piece in model.pieces}
    features = {
        "words or characters as pieces": trainer.model_type
        in (TrainerSpec.WORD, TrainerSpec.CHAR),
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "word marks after words": trainer.treat_whitespace_as_suffix,
        "no word marks": not normalizer.escape_whitespaces,
        "user-defined or unused pieces": piece_types
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
    }
    return [feature for feature, present in features.items() if present]


def _get_surface_form(piece: _Piece, unknown_surface: str) -> bytes:
    match piece.type:
        case _Piece.CONTROL:
            return b""
        case _Piece.UNKNOWN:
            return unknown_surface.encode()
        case _Piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
    return piece.piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
