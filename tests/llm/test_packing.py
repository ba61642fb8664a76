import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from chartlake.llm import plans
from chartlake.llm.packing import nnls
from chartlake.llm.packing.layout import (
    PackingStrategy,
    fit_exact_strategies,
    fit_greedy_strategies,
    plan_layout,
)
from chartlake.llm.packing.sequences import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_extra_columns,
)


def build_histogram(window, counts):
    histogram = np.zeros(window + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def get_sequence_lengths(pieces):
    """Return the token count per sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert list(sequences) == list(range(len(sequences)))
    return list(map(sum, sequences.values()))


@pytest.mark.parametrize("seed", range(6))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    columns = np.array(
        [c for c in combinations_with_replacement(range(90), 3) if sum(c) == 90]
    )
    target = rng.integers(0, 1000, 90) * (rng.random(90) < 0.3 + seed / 8)
    x = nnls.solve(columns, target)
    matrix = np.stack(
        [np.bincount(column, minlength=90)[1:] for column in columns], axis=1
    )
    neg_gradient = matrix.T @ (target[1:] - matrix @ x)
    assert x.min() >= 0 and np.count_nonzero(x) < 90
    assert neg_gradient.max() < 1e-4 and np.abs(neg_gradient[x > 0]).max() < 1e-4


def test_exact_strategies_use_fewer_sequences_than_greedy():
    remaining = build_histogram(20, {8: 300, 6: 600})
    assert sum(strategy.repeats for strategy in fit_greedy_strategies(remaining)) == 350
    assert fit_exact_strategies(remaining, depth=3) == [
        PackingStrategy(300, {8: 1, 6: 2})
    ]
    assert not remaining.any()


@pytest.mark.parametrize("max_padding", [0, 3, 32])
@pytest.mark.parametrize("seed", range(5))
def test_layout_places_every_piece_without_overlap(seed, max_padding):
    rng = np.random.default_rng(seed)
    counts = np.append(0, rng.integers(0, 40, 32) * (rng.random(32) < 0.2 + seed / 5))
    ranks = defaultdict(list)
    occupancy = np.zeros(32 * counts.sum(), int)
    for length, first_rank, num_pieces, per_sequence, position in plan_layout(
        counts, 3, max_padding
    ):
        for n in range(num_pieces):
            ranks[length].append(first_rank + n)
            occupancy[position + n // per_sequence * 32 + n % per_sequence * length :][
                :length
            ] += 1
    assert all(
        ranks[length] == list(range(count)) for length, count in enumerate(counts)
    )
    sequences = occupancy.reshape(-1, 32)
    assert occupancy.max() == 1 and (np.diff(sequences) <= 0).all()
    assert (np.trim_zeros(sequences.sum(axis=1))[:-1] >= 32 - max_padding).all()


def test_layout_stays_compact_for_huge_piece_counts():
    counts = np.append(0, np.random.default_rng(0).integers(0, 2 * 10**9, 256))
    slots = plan_layout(counts, 3, 4)
    assert sum(slot.pieces for slot in slots) == counts.sum()
    assert len(slots) < 8 * 256


def test_edge_case_documents_can_be_reconstructed_from_pieces(shuffling_spark, encoder):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n % 70)) for n in range(100, 700)]
    df = with_extra_columns(documents(shuffling_spark, rows), "ids", "length", "offset")
    pieces = pack_documents(df, encoder, window=64, max_padding=2).collect()
    actual = [
        (p.doc_id, p.start + n, id_)
        for p in pieces
        for n, id_ in enumerate(unpack_token_ids(p.ids))
    ]
    expected = [
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(get_reference_token_ids(text))
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        62 <= num_tokens <= 64 for num_tokens in get_sequence_lengths(pieces)[:-1]
    )


def test_splits_documents_whose_length_packs_poorly(spark, encoder):
    df = documents(spark, [(n, "a" + " a" * 31) for n in range(3000)])
    pieces = pack_documents(df, encoder, window=64).collect()
    assert set(get_sequence_lengths(pieces)[:-1]) == {64}
    assert sum(piece.length for piece in pieces) == 33 * 3000


def test_packing_is_independent_of_partitioning(spark, encoder):
    rows = [(n, generate_text(n, n % 9)) for n in range(500)]
    single_partition, multi_partition = (
        pack_documents(documents(spark, rows, n), encoder, 32).collect() for n in (1, 7)
    )
    assert sorted(single_partition) == sorted(multi_partition)


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16), (15, 16)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, encoder, words, padded
):
    text = " a" * words
    pieces_df = pack_documents(documents(spark, [(1, text)]), encoder, window=16)
    [row] = assemble_sequences(
        pieces_df, encoder.dtype, window=16, padding_id=300
    ).collect()
    assert unpack_token_ids(row.ids) == get_reference_token_ids(text) + [300] * (
        padded - words - 1
    )
    assert (row.n_tokens, row.doc_ids, row.lengths) == (words + 1, [1], [words + 1])


def test_empty_input(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()


def test_report_covers_every_token_with_little_padding(
    spark, sample_dir, sample_documents, encoder
):
    pieces = plans.report_packed_pieces(spark, sample_dir).orderBy("start").collect()
    for row in sample_documents.collect():
        ids, doc_pieces = np.array(get_reference_token_ids(row.text), "<u4"), [
            p for p in pieces if p[0] == row[0]
        ]
        assert [*(p.start for p in doc_pieces), len(ids)] == [
            0,
            *accumulate(p.length for p in doc_pieces),
        ]
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start :][: p.length]) for p in doc_pieces
        )
        assert {p.doc_tokens for p in doc_pieces} == {len(ids)}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
