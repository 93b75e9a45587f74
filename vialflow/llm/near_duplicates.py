"""Near-duplicate document clustering using MinHash LSH, odd sketches and exact verification.

Two documents are linked if they share an LSH bucket, their sketches are close and their full
shingle sets meet the threshold. Every such link counts, without enumerating a bucket's pairs:

1. Documents with identical shingle sets are deduplicated.
2. Documents that share buckets are grouped into blocks of bounded size. Each task links the members
   of two blocks and returns a spanning forest, which connects most clusters in linear time.
3. Buckets that still contain multiple components are split into tiles, where sketches of documents
   outside the bucket's largest component are compared with those of all its members.
4. Candidates with close sketches are grouped by block pair and verified in a second pass.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from vialflow.llm.batches import map_groups, apply_text_udf
from vialflow.llm.frames import (
    document_id,
    document_key,
    explode_salts,
    to_fraction,
    materialise,
    select_distinct_documents,
    salt_for,
    join_results,
)
from vialflow.llm.minhash import (
    SIGNATURE_SCHEMA,
    ShingleSimilarity,
    hamming_distances,
    stack_sketches,
)
from vialflow.operators.graphs import connected_components
from vialflow.operators.joins import lookup
from vialflow.runtime import temporary_stages

_DOCUMENT_KEY_TYPE = "struct<id:long,variant:long>"
_SIGNATURE_BYTES = 512
_BLOCK_BYTES = 2**20
_TILE_ROWS = 2048


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_bytes: int = _BLOCK_BYTES,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each document becomes a set of shingles
    of ``shingle_words`` words, or a single shingle if it has fewer words. Documents are linked when
    their Jaccard similarity is at least ``threshold``. There are no false positives; the false
    negative rate is below 1 in 100,000 at the threshold and far lower above it.

    ``kept`` marks the earliest document in each component. A null or blank text has no shingles and
    forms its own component. See the package documentation for how duplicate rows, null ids and
    other columns are handled.

    Each task holds twice ``block_bytes`` of text, or twice ``tile_rows`` sketches, at a time.
    Neither parameter affects the result.
    """

    def build_fields(result: Column) -> Column:
        return struct(
            result["n_shingles"].alias("n_shingles"),
            document_id(result["root"]).alias("component_id"),
            (result["root"] == result["document"]).alias("kept"),
        )

    roots = _get_component_roots(
        documents, threshold, shingle_words, block_bytes, tile_rows
    )
    return join_results(
        documents, document_key(), roots.dropDuplicates(["document"]), build_fields
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` component, with columns unchanged."""
    roots = _get_component_roots(
        documents, threshold, shingle_words, _BLOCK_BYTES, _TILE_ROWS
    )
    return select_distinct_documents(
        documents, roots.filter(col("document") == col("root"))
    )


def _get_component_roots(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    block_bytes: int,
    tile_rows: int,
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and ``root`` (earliest in its component)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    measure = ShingleSimilarity(to_fraction(threshold), shingle_words)
    with temporary_stages(documents.sparkSession, keep_last=True):
        return materialise(
            _compute_component_roots(documents, measure, block_bytes, tile_rows)
        )


def _compute_component_roots(
    documents: DataFrame, measure: ShingleSimilarity, block_bytes: int, tile_rows: int
) -> DataFrame:
    size = (octet_length("text") + _SIGNATURE_BYTES).alias("size")
    signature = apply_text_udf(measure.sign, SIGNATURE_SCHEMA).alias("signature")
    signatures = documents.select(document_key(), size, signature)
    signatures = materialise(signatures.select("document", "size", "signature.*"))
    distinct = materialise(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min(struct("document", "size", "buckets", "sketch")).alias("first"))
        .select("fingerprint", "first.*")
    )
    members = materialise(_assign_blocks(distinct, block_bytes))
    texts = documents.select(document_key(), col("text").cast("string"))
    members = materialise(members.join(texts, "document").dropDuplicates(["document"]))
    roots = _connected_components(members, measure, tile_rows)

    root = coalesce("root", "document").alias("root")
    root_lookup = distinct.join(roots, "document", "left").select("fingerprint", root)
    return lookup(signatures, root_lookup, "fingerprint", "left").select(
        "document", "n_shingles", root
    )


def _assign_blocks(distinct: DataFrame, block_bytes: int) -> DataFrame:
    """Return documents that share a bucket, with shared ``buckets``, ``block`` and ``next`` block.

    Documents with the same ``hub`` (the minimum id in any of their buckets) are hashed into a ring
    of blocks.
    """
    entries = distinct.select("document", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"), F.min("document.id").alias("hub"))
        .filter(col("members") > 1)
    )
    members = (
        lookup(entries, shared_buckets, "bucket")
        .groupBy("document")
        .agg(collect_set("bucket").alias("buckets"), F.min("hub").alias("hub"))
    )
    members = materialise(
        members.join(distinct.select("document", "size", "sketch"), "document")
    )
    block_counts = members.groupBy("hub").agg(
        ceil(F.sum("size") / block_bytes).alias("blocks")
    )
    salt = salt_for("document", "blocks")
    return lookup(members, block_counts, "hub").select(
        "document",
        "buckets",
        "sketch",
        xxhash64("hub", salt).alias("block"),
        xxhash64("hub", (salt + 1) % col("blocks")).alias("next"),
    )


def _connected_components(
    members: DataFrame, measure: ShingleSimilarity, tile_rows: int
) -> DataFrame:
    """Return each member's ``root``, the earliest document in its connected component."""

    def merge_components(labels: DataFrame, groups: DataFrame) -> DataFrame:
        rows = groups.select("meeting", "component", "buckets", "sketch", "text")
        edge_schema = f"src {_DOCUMENT_KEY_TYPE}, dst {_DOCUMENT_KEY_TYPE}"
        edges = map_groups(
            rows, ["meeting"], partial(_spanning_edges, measure), edge_schema
        )
        merged = connected_components(edges).toDF("component", "merged")
        component = coalesce("merged", "component").alias("component")
        relabelled = lookup(labels, merged, "component", "left").select(
            "document", component
        )
        return materialise(relabelled)

    singletons = members.withColumn("component", col("document"))
    adjacent_blocks = explode(array_distinct(array("block", "next")))
    labels = merge_components(
        singletons, singletons.withColumn("meeting", adjacent_blocks)
    )
    labelled = members.join(labels, "document")
    block_pairs = materialise(_unresolved_block_pairs(labelled, measure, tile_rows))
    if not block_pairs.isEmpty():
        labels = merge_components(labels, labelled.join(block_pairs, "document"))
    roots = labels.groupBy("component").agg(F.min("document").alias("root"))
    return lookup(labels, roots, "component").select("document", "root")


def _unresolved_block_pairs(
    members: DataFrame, measure: ShingleSimilarity, tile_rows: int
) -> DataFrame:
    """Return block pairs (``meeting``) that may have missing edges, per candidate ``document``."""
    entries = members.select(
        "document", "component", "block", "sketch", explode("buckets").alias("bucket")
    )
    n_outside_largest = col("total") - col("largest.count")
    unresolved_buckets = (
        entries.groupBy("bucket", "component")
        .agg(
            count("*").alias("count"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "component")).alias("largest"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .filter(col("spans_blocks") & (n_outside_largest > 0))
        .select(
            "bucket",
            col("largest.component").alias("largest"),
            ceil(n_outside_largest / tile_rows).alias("rows"),
            ceil(col("total") / tile_rows).alias("columns"),
        )
    )
    entries = materialise(lookup(entries, unresolved_buckets, "bucket"))
    probes = entries.filter(col("component") != col("largest")).withColumns(
        {"row": salt_for("document", "rows"), "column": explode_salts(col("columns"))}
    )
    targets = entries.withColumns(
        {"row": explode_salts(col("rows")), "column": salt_for("document", "columns")}
    )
    tile_keys = ["bucket", "row", "column"]
    tiles = probes.withColumn("asks", lit(True)).union(
        targets.withColumn("asks", lit(False))
    )
    candidates = map_groups(
        tiles.select(*tile_keys, "asks", "document", "component", "block", "sketch"),
        tile_keys,
        partial(_find_sketch_candidates, measure),
        f"meeting array<long>, documents array<{_DOCUMENT_KEY_TYPE}>",
    )
    return map_groups(
        candidates,
        ["meeting"],
        _explode_candidates,
        f"meeting array<long>, document {_DOCUMENT_KEY_TYPE}",
    )


def _find_sketch_candidates(measure: ShingleSimilarity, tile: list) -> Iterator[tuple]:
    """Return documents with close sketches across blocks and components, grouped by block pair."""
    targets = [entry for entry in tile if not entry.asks]
    sketches = stack_sketches(entry.sketch for entry in targets)
    max_distance = measure.sketch_limit
    blocks = np.array([entry.block for entry in targets])
    components = np.array([_as_tuple(entry.component) for entry in targets]).reshape(
        -1, 2
    )
    docs_by_pair = defaultdict(set)
    masks_by_block = defaultdict(bool)
    for entry in (entry for entry in tile if entry.asks):
        mask = (
            hamming_distances(sketches, stack_sketches([entry.sketch])) <= max_distance
        )
        mask &= (blocks != entry.block) & (
            components != _as_tuple(entry.component)
        ).any(axis=1)
        masks_by_block[entry.block] |= mask
        for block in set(blocks[mask].tolist()):
            docs_by_pair[frozenset([entry.block, block])].add(_as_tuple(entry.document))
    for block, mask in masks_by_block.items():
        for entry in map(targets.__getitem__, np.flatnonzero(mask)):
            docs_by_pair[frozenset([entry.block, block])].add(_as_tuple(entry.document))
    return (
        (sorted(pair), sorted(documents)) for pair, documents in docs_by_pair.items()
    )


def _explode_candidates(lists: list) -> Iterator[tuple]:
    documents = {_as_tuple(document) for row in lists for document in row.documents}
    return ((lists[0].meeting, document) for document in documents)


def _spanning_edges(measure: ShingleSimilarity, members: list) -> Iterator[tuple]:
    """Link each component to the smallest reachable one, skipping already connected pairs."""
    components = sorted({_as_tuple(member.component) for member in members})
    label_by_component = {
        component: label for label, component in enumerate(components)
    }
    initial_labels = [
        label_by_component[_as_tuple(member.component)] for member in members
    ]
    labels = np.array(initial_labels)
    max_distance = measure.sketch_limit
    sketches = stack_sketches(member.sketch for member in members)
    get_shingles = cache(lambda idx: measure.shingles(members[idx].text))

    for i in range(1, len(members)):
        buckets = set(members[i].buckets)
        distances = hamming_distances(sketches[:i], sketches[i])
        candidates = np.flatnonzero(
            (distances <= max_distance) & (labels[:i] != labels[i])
        )
        candidates = candidates[np.argsort(distances[candidates])]
        while len(candidates):
            j, candidates = int(candidates[0]), candidates[1:]
            shares_band = not buckets.isdisjoint(members[j].buckets)
            if shares_band and measure.confirms(get_shingles(i), get_shingles(j)):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    edges = {
        (src, dst) for src, dst in zip(initial_labels, labels.tolist()) if src != dst
    }
    return ((components[src], components[dst]) for src, dst in edges)


def _as_tuple(document: dict) -> tuple[int, int]:
    return document["id"], document["variant"]
