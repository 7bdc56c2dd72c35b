import math
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotelake.llm import packing
from quotelake.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    with_checksums,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import as_bytes, documents, encode_text, edge_case_rows


def collect_sequences(packed_df, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece["offset"]):
        sequence_pieces = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(
            prev_piece["length"] for prev_piece in sequence_pieces
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequence_pieces.append(piece)
    return sequences


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_placement_matches_linear_best_fit_search(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20:
            free_spaces.remove(best_fit)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit - length]))[
            -max_open_bins:
        ]
        assert bins.place(length)[1] == 20 - best_fit


def test_fullest_bin_is_closed_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (8, 6, 7, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]
    with pytest.raises(ValueError):
        bins.place(11)


def test_packs_all_tokens_of_edge_case_rows(spark):
    packed_df = with_checksums(pack_documents(documents(spark, edge_case_rows())))
    expected = []
    for doc_id, text in edge_case_rows():
        token_ids = encode_text(text, 1)
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(as_bytes(piece_tokens)),
                )
            )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert (
        len(collect_sequences(packed_df, 4096))
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


def test_parallel_packing_is_efficient_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LEAST_TASK_BYTES", 200_000)
    rng = random.Random(1)
    lengths = sorted(min(math.ceil(rng.lognormvariate(4, 1)), 512) for _ in range(6000))
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    packed_dfs = [
        pack_documents(documents(spark, rows, num_partitions), 512, open_bins=64)
        for num_partitions in (1, 7)
    ]
    assert_same_rows(*packed_dfs)
    sequences = collect_sequences(packed_dfs[0], 512)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert len(sequences) <= 1.01 * sum(lengths) / 512


def test_assemble_sequences_preserves_piece_order(spark):
    packed_df = pack_documents(documents(spark, edge_case_rows()[8:]), 128)
    sequences = collect_sequences(packed_df, 128)
    for row in assemble_sequences(packed_df).collect():
        pieces = sequences.pop(row["sequence_id"])
        assert row["token_ids"] == b"".join(piece["token_ids"] for piece in pieces)
        assert row["doc_ids"] == [piece["doc_id"] for piece in pieces]
    assert not sequences


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0
