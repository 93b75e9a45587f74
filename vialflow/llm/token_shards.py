"""Store a tokenised corpus as compressed wavelet-matrix shards, searchable without decoding.

A store is a folder with ``shards/*.vwm`` files and the Parquet table ``manifest``. Each task
attempt writes uniquely named files, and only files listed in the manifest are read. Spark commits
the manifest, so a lost executor can leave an orphaned file but cannot corrupt the store.

A shard file is a single checksummed Zstandard frame. The payload is little-endian:

    4 bytes     magic "VWM1"
    3 x uint64  document, token and bit-plane counts
    per document: int64 id, uint8 null flag for the id, int64 token count
    per plane:  packed bits, least significant bit first, padded to a multiple of 512
"""

import os
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vialflow.llm.batches import map_rows, text_chunks
from vialflow.llm.frames import document_key
from vialflow.llm.tokens import CHUNK_BYTES, ID_TYPE, Encoder, broadcast_encoder
from vialflow.llm.wavelet import BitPlane, WaveletMatrix
from vialflow.runtime import get_shuffle_partitions
from vialflow.sources import files

_MAGIC = b"VWM1"
_HEADER_FORMAT = "<4s3Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = (
    "file string, part long, start_in_part long, n_documents long, n_tokens long"
)


@dataclass(frozen=True)
class Shard:
    """A group of complete documents and their tokens. Training jobs can read it without Spark."""

    documents: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def read(cls, uri: str) -> "Shard":
        """Read a shard file, raising an error if it is corrupt or has the wrong format."""
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_stream(path) as stream:
            data = zstandard.decompress(stream.read())
        magic, n_documents, n_tokens, n_planes = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        documents = np.frombuffer(data, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
        packed = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + documents.nbytes)
        planes = [BitPlane(plane, n_tokens) for plane in packed.reshape(n_planes, -1)]
        return cls(documents, WaveletMatrix(planes, n_tokens))

    def write(self, uri: str) -> None:
        """Write the shard to a single file."""
        planes = [plane.packed for plane in self.tokens.planes]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.documents), self.tokens.length, len(planes)
        )
        data = b"".join([header, self.documents.tobytes(), *planes])
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as stream:
            stream.write(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress(data)
            )

    def doc_ids(self) -> pa.Array:
        """Return the document ids as a nullable Arrow array."""
        return pa.array(
            self.documents["id"].copy(), mask=self.documents["id_is_null"].copy()
        )

    def bounds(self) -> np.ndarray:
        """Return each document's token offset in the shard, followed by the final end offset."""
        return np.concatenate([[0], np.cumsum(self.documents["n_tokens"])])


@dataclass(frozen=True)
class TokenStore:
    """Token shards in a folder accessible to all executors. Positions are global across shards."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return the ``file``, ``start``, ``n_documents`` and ``n_tokens`` of each shard."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        part_sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        # The unpartitioned window has only one row per task that wrote shards.
        part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        start = (col("before") + col("start_in_part")).alias("start")
        return manifest.join(
            part_sizes.withColumn("before", part_offset), "part"
        ).select("file", start, "n_documents", "n_tokens")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids`` (little-endian uint32) per document."""

        def decode_documents(shard: Shard, entry) -> Sequence:
            bounds = shard.bounds()
            ids = shard.tokens.values().astype(ID_TYPE)
            packed_ids = [
                doc_tokens.tobytes() for doc_tokens in np.split(ids, bounds[1:-1])
            ]
            return (
                shard.doc_ids(),
                entry.start + bounds[:-1],
                np.diff(bounds),
                packed_ids,
            )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._ask(self.shards(), decode_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position, token_id`` for ``[start, end)``, reading only overlapping shards."""

        def read_range(shard: Shard, entry) -> Sequence:
            positions = np.arange(
                max(start - entry.start, 0), min(end - entry.start, entry.n_tokens)
            )
            return entry.start + positions, shard.tokens.at(positions)

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._ask(
            self.shards().filter(overlaps), read_range, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``. An empty store returns no rows."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _) -> Sequence:
            return distinct_ids, [
                shard.tokens.count(token_id) for token_id in distinct_ids
            ]

        shard_counts = self._ask(
            self.shards(), count_tokens, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard, entry) -> Sequence:
            bounds = shard.bounds()
            positions = shard.tokens.find(token_id)
            doc_idx = np.searchsorted(bounds, positions, side="right") - 1
            return (
                entry.start + positions,
                shard.doc_ids().take(doc_idx),
                positions - bounds[doc_idx],
            )

        return self._ask(
            self.shards(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _ask(self, shards: DataFrame, query_fn: Callable, schema: str) -> DataFrame:
        folder = files.qualify_path(self.spark, self.folder)

        def query_shards(entries: Iterator) -> Iterator[Sequence]:
            for entry in entries:
                yield query_fn(Shard.read(f"{folder}/shards/{entry.file}"), entry)

        # Set the partition count to prevent coalescing: rows are small, but each reads a full file.
        return map_rows(
            shards.repartition(get_shuffle_partitions(self.spark), "file"),
            query_shards,
            schema,
        )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_tokens: int = 2**21,
) -> TokenStore:
    """Tokenise each row, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    A shard is flushed after the document that brings it to at least ``shard_tokens``. Null or
    empty text encodes to just ``end_id``. Duplicate rows are kept, null ids sort last and other
    columns are dropped. Empty input produces an empty store. Raises if the folder already
    contains a store.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    folder = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in _build_shards(batches, encoder.value, end_id, shard_tokens):
            file_name = f"{partition_id:06d}-{offset:013d}-{uuid.uuid4().hex}.vwm"
            shard.write(f"{folder}/shards/{file_name}")
            entry = {"file": file_name, "part": partition_id, "start_in_part": offset}
            sizes = {
                "n_documents": len(shard.documents),
                "n_tokens": shard.tokens.length,
            }
            yield pa.RecordBatch.from_pylist([entry | sizes])
            offset += shard.tokens.length

    sorted_documents = (
        documents.select(
            document_key(), col("doc_id").cast("long"), col("text").cast("string")
        )
        .repartitionByRange("document")
        .sortWithinPartitions("document")
    )
    sorted_documents.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    documents, token_arrays, n_tokens = [], [], 0

    def build_shard() -> Shard:
        return Shard(
            np.array(documents, _DOCUMENT_DTYPE),
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )

    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunks(batch["text"], CHUNK_BYTES)
    )
    for chunk in chunks:
        ids, bounds = encoder.encode(chunk["text"], end_id)
        for doc_id, doc_tokens in zip(
            chunk["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        ):
            documents.append((doc_id or 0, doc_id is None, len(doc_tokens)))
            token_arrays.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= shard_tokens:
                yield build_shard()
                documents, token_arrays, n_tokens = [], [], 0
    if documents:
        yield build_shard()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if uri.startswith("file:") or ":/" not in uri:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
