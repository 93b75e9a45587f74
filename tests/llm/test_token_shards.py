import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    create_corpus_df,
    sort_by_document_key,
    library_ids,
    generate_words,
    assign_doc_ids,
    add_edge_case_rows,
)
from tests.support import assert_rows
from vialflow.llm.queries import read_table, stored_tokens
from vialflow.llm.token_shards import Shard, TokenStore, write_token_shards
from vialflow.llm.wavelet import WaveletMatrix


def expected_token_layout(rows):
    encoded = [np.array([*library_ids(text), 1], "<u4") for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 2000]),
    st.integers(0, 20),
    st.integers(0),
)
def test_wavelet_matrix_queries_match_numpy(length, bits, seed):
    values = np.random.default_rng(seed).zipf(1.2, length) % 2**bits
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.at(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {0, 1, -1, 2**bits, *values[-2:].tolist()}:
        assert matrix.find(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == (values == value).sum()


def test_store_round_trips_counts_and_locates_tokens(spark, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(generate_words(rng, rng.randrange(99))) for _ in range(60)]
    rows = add_edge_case_rows(assign_doc_ids(texts), long_words=20_000)
    write_token_shards(
        create_corpus_df(spark, rows), str(tmp_path), end_id=1, shard_tokens=1000
    )
    store = TokenStore(spark, str(tmp_path))
    row_counts = Counter(rows)
    expected = expected_token_layout(
        [r for r in sort_by_document_key(spark, rows) for _ in range(row_counts[r])]
    )
    token_stream = np.concatenate([ids for *_, ids in expected]).tolist()
    # Simulate an orphaned shard file left by a task whose executor was lost.
    shard_path = min(tmp_path.glob("shards/*.vwm"))
    shard_path.with_name("stray.vwm").write_bytes(shard_path.read_bytes())

    assert store.shards().count() > 5
    assert_rows(store.documents(), [(*row[:3], row[3].tobytes()) for row in expected])
    assert_rows(
        store.tokens_between(900, 3100), list(enumerate(token_stream))[900:3100]
    )
    query_tokens = [1, token_stream[0], 49_000, 10**7]
    assert_rows(
        store.counts(query_tokens * 2),
        [(token, token_stream.count(token)) for token in set(query_tokens)],
    )
    end_token_positions = [
        (start + size - 1, doc_id, size - 1) for doc_id, start, size, _ in expected
    ]
    assert_rows(store.occurrences(1), end_token_positions)

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(create_corpus_df(spark, rows), str(tmp_path), end_id=1)
    # Flip one bit to simulate a corrupted shard.
    corrupted_bytes = bytearray(shard_path.read_bytes())
    corrupted_bytes[len(corrupted_bytes) // 2] ^= 1
    shard_path.write_bytes(corrupted_bytes)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(str(shard_path))


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert (
        write_token_shards(create_corpus_df(spark, []), str(tmp_path), 1)
        .documents()
        .collect()
        == []
    )


def test_query_returns_checksum_per_document(spark, small_data):
    rows = sorted(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_token_layout(rows)]
    assert_rows(stored_tokens(spark, small_data), expected)
