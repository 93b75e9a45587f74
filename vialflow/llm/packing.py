"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). Pieces of equal length are
interchangeable, so a histogram of piece lengths determines the packing plan for the whole corpus.
Spark builds the histogram, ranks the pieces within each length and joins them to the plan. The
result matches a single sequential run over all pieces, however the corpus is partitioned.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vialflow.llm.batches import apply_text_udf
from vialflow.llm.frames import materialise
from vialflow.llm.tokens import CHUNK_BYTES, broadcast_encoder
from vialflow.runtime import create_literal_df

_NUM_SALTS = 1024
_PLAN_SCHEMA = "size long, first_rank long, end_rank long, first_bin long, per_bin long, filled long"


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with the ids as little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Duplicate rows and
    rows with a null id are tokenized like any others. Other columns are dropped.
    """
    _validate_capacity(capacity)
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def encode_pieces(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts, end_id)
        splits = (
            [*range(start, end, capacity), end]
            for start, end in pairwise(offsets.tolist())
        )
        return [
            [[ids[a:b].tobytes() for a, b in pairwise(bounds)] for bounds in splits]
        ]

    encoded = apply_text_udf(
        encode_pieces, "pieces array<binary>", chunk_bytes=CHUNK_BYTES
    )
    piece = col("piece")
    return (
        documents.select("doc_id", encoded.alias("encoded"))
        .select("doc_id", posexplode("encoded.pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            piece,
            (piece.cast("long") * capacity).alias("start"),
            (octet_length("ids") / 4).cast("long").alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. The ``identity`` columns
    break ties between pieces of equal length; duplicate rows are packed separately. Input columns
    are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Empty input yields no
    sequences. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    _validate_capacity(capacity)
    salted = materialise(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(col("length").between(1, capacity), col("length")).alias("size"),
            pmod(xxhash64(*identity), lit(_NUM_SALTS)).alias("salt"),
        )
    )
    counts = dict(salted.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = create_literal_df(
        pieces.sparkSession, plan_best_fit(counts, capacity), _PLAN_SCHEMA
    )

    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("salt"))
    rank_offsets = salted.groupBy("size", "salt").count()
    rank_offsets = rank_offsets.select(
        "size", "salt", (running_count - col("count")).alias("before")
    )
    salt_window = Window.partitionBy("size", "salt").orderBy(
        *(col("row")[name] for name in identity)
    )
    ranked = salted.join(rank_offsets, ["size", "salt"]).withColumn(
        "rank", col("before") + row_number().over(salt_window) - 1
    )
    rank_in_step = col("rank") - col("first_rank")
    per_bin = col("per_bin")
    # Safe to broadcast: the capacity alone bounds the size of the plan; see plan_best_fit.
    return (
        ranked.join(broadcast(plan), "size")
        .filter((rank_in_step >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_bin") + call_function("div", rank_in_step, per_bin)).alias(
                "sequence_id"
            ),
            (col("filled") + rank_in_step % per_bin * col("size")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Run best-fit decreasing on a length histogram, one range of equally full bins at a time.

    Each step appends a rank range of equal-length pieces to consecutive bins, a fixed number per
    bin. A bin remains the best fit until the length no longer fits, so the result is the same as
    placing the pieces one at a time.

    Each length adds at most two bin ranges, and a bin holds fewer than ``sqrt(2 * capacity)``
    distinct lengths, so there are under ``(2 * capacity) ** 1.5`` steps for any number of pieces.
    """
    bins = _OpenBins(capacity)
    bins.add(capacity, range(sum(counts.values())))
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            free_space, best_bins = bins.take_tightest(length)
            per_bin = min(free_space // length, remaining)
            used = best_bins[: remaining // per_bin]
            yield length, placed, placed + len(used) * per_bin, used[
                0
            ], per_bin, capacity - free_space
            placed += len(used) * per_bin
            bins.add(free_space, best_bins[len(used) :])
            bins.add(free_space - per_bin * length, used)


class _OpenBins:
    """Bin ranges indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._by_room[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._by_room[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
