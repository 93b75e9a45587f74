import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    library_ids,
    generate_words,
    assign_doc_ids,
    add_edge_case_rows,
)
from tests.support import assert_rows
from vialflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from vialflow.llm.queries import packed_pieces, read_table


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validated_sequence_lengths(placements):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


@given(st.integers(1, 40), st.lists(st.integers(0, 999), max_size=80))
def test_plan_matches_reference_best_fit_decreasing(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    placements = [
        (first_bin + i // per_bin, base_offset + i % per_bin * length, length)
        for length, start, end, first_bin, per_bin, base_offset in plan_best_fit(
            Counter(lengths), capacity
        )
        for i in range(end - start)
    ]
    assert validated_sequence_lengths(placements) == reference_best_fit(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(list(plan_best_fit(counts, 2048))) < 20_000


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(6)
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(150)]
    rows = add_edge_case_rows(
        assign_doc_ids([*texts, "a " * 63, "a " * 64]), long_words=20_000
    )
    packed_df = pack_pieces(
        tokenize_and_split(create_corpus_df(spark, rows), capacity=64), capacity=64
    )
    pieces = packed_df.collect()

    assert Counter(piece[:5] for piece in pieces) == Counter(expected_pieces(rows, 64))
    sequence_lengths = validated_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sequence_lengths == reference_best_fit(
        (piece.length for piece in pieces), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packs_arbitrary_rows_with_valid_lengths(spark):
    def pack_lengths(*lengths):
        df = create_corpus_df(spark, [(length, None) for length in lengths])
        return pack_pieces(df.withColumn("length", df.doc_id), 10, identity=["text"])

    packed_rows = pack_lengths(6, 4, 6, 4).collect()
    assert validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    ) == [10, 10]
    assert_other_columns_unchanged(packed_rows, ["length", "offset"])
    assert pack_pieces(tokenize_and_split(create_corpus_df(spark, []))).collect() == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="from 1 to 10"):
            pack_lengths(length)


def test_query_returns_checksum_per_piece(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_rows(
        packed_pieces(spark, small_data).drop("sequence_id", "offset"), expected
    )
