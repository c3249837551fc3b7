"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are candidates, and are
compared in two passes, neither of which materializes all pairs in a bucket:

1. Each node is compared only with the hub of each of its buckets. This connects most of each group at linear cost.
2. If a bucket still spans several groups, the nodes outside its largest group are compared with all its other nodes.

Every candidate pair is therefore either compared or already connected. Each pass partitions its buckets into tiles
of bounded size. Pairs in a tile are first pruned by signature; texts are fetched and compared exactly only for the
remaining pairs, and a task emits only the edges that merge two groups.

Null texts and texts without words match nothing. Null ids sort last, so a group's id is null only if all of its ids
are null. Duplicate rows belong to the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, struct, when

from hazledger.llm.arrays import split_batches, rows_to_batches
from hazledger.llm.documents import (
    ROW_KEY_TYPE,
    row_key,
    shuffles_freed,
    stored,
    select_rows_by_key,
    sanitize_text,
)
from hazledger.llm.minhash import ShingleSetCache, MinHashConfig
from hazledger.operators.components import connected_components
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.sources.scratch import IterationCheckpointer

# Approximate number of shingles on each side of a tile, counting a fixed overhead of `NODE_WEIGHT` per node.
TILE_WEIGHT, NODE_WEIGHT = 300_000, 300
# Number of low bits of a bucket id that store its band index.
BAND_BITS = 12
TILE_FIELD = "tile struct<bucket long, row int, column int>"
# Number of a node's candidate partners to compare before filtering out those that have since been connected to it.
PARTNER_BATCH_SIZE = 32
Batches = Iterator[pa.RecordBatch]


def mark_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `kept` (it has that id)."""
    members, representatives = _build_duplicate_groups(docs, similarity, tile_weight)
    return join_skewed(members, representatives, "label").selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the minimum id from each near-duplicate group."""
    _, representatives = _build_duplicate_groups(docs, similarity, tile_weight)
    return select_rows_by_key(
        docs, row_key(), representatives.selectExpr("leader AS key")
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled rows and each label's `leader` key, freeing the signatures and candidates from disk."""
    with shuffles_freed(docs.sparkSession):
        members = IterationCheckpointer("members").compute(
            partial(_assign_group_labels, docs, similarity, tile_weight)
        )
    return members, summarize(
        members, "label", leader="min(struct(key.doc_id IS NULL, key)).key"
    )


def _assign_group_labels(
    docs: DataFrame, similarity: MinHashConfig, tile_weight: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and group `label`."""
    texts = docs.select(row_key(), sanitize_text().cast("binary").alias("text"))
    schema = f"key {ROW_KEY_TYPE}, node binary, n_shingles long, signature binary"
    sketches = stored(
        texts.mapInArrow(partial(_compute_signatures, similarity), schema), "sketches"
    )
    non_empty = sketches.where("n_shingles > 0")
    nodes = summarize(
        non_empty,
        "node",
        key="min(key)",
        n_shingles="max(n_shingles)",
        signature="max(signature)",
    )
    buckets = stored(_find_candidate_buckets(nodes, similarity), "buckets")
    centrality = summarize(buckets, "node", crowd="sum(size)")
    candidates = (
        join_skewed(texts, nodes.join(centrality, "node"), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    candidates = stored(candidates, "candidates")
    find_edges = partial(_find_similarity_edges, candidates, similarity, tile_weight)

    # A node in many large buckets is central and the most likely to match the others, so it is chosen as the hub.
    scored_buckets = buckets.join(
        candidates.select("node", "n_shingles", "crowd"), "node"
    )
    hubs = summarize(
        scored_buckets, "bucket", hub="max(struct(crowd, node, n_shingles))"
    )
    spokes = stored(
        join_skewed(scored_buckets, hubs, "bucket").where("node != hub.node"), "spokes"
    )
    hub_components = stored(
        connected_components(find_edges(_build_hub_buckets(spokes))), "groups"
    )
    labelled = _relabel(
        spokes.selectExpr("bucket", "node", "n_shingles", "node AS label"),
        hub_components,
    )
    merged_components = connected_components(
        find_edges(_find_multi_label_buckets(labelled))
    )

    members = sketches.selectExpr("key", "n_shingles", "node AS label")
    return _relabel(_relabel(members, hub_components), merged_components)


def _find_candidate_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return `bucket`, `size` and `node` for each member of every LSH bucket that has more than one node."""
    if similarity.bands > 2**BAND_BITS:
        raise ValueError(
            f"{similarity} needs {similarity.bands} bands; use fewer hashes per band"
        )
    band_bytes = 2 * similarity.band_hashes
    bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    band_hash_expr = (
        f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    bucketed = bands.selectExpr(
        "node", f"shiftleft({band_hash_expr}, {BAND_BITS}) | band AS bucket"
    )
    return join_skewed(
        bucketed,
        summarize(bucketed, "bucket", size="count(*)").where("size > 1"),
        "bucket",
    )


def _build_hub_buckets(spokes: DataFrame) -> DataFrame:
    """Build one bucket per hub, assigned to band 0, in which the hub probes its spokes from all original buckets."""
    return (
        spokes.selectExpr(
            f"shiftleft(xxhash64(hub.node), {BAND_BITS}) AS bucket",
            "stack(2, hub.node, hub.n_shingles, true, node, n_shingles, false) AS (node, n_shingles, probes)",
        )
        .distinct()
        .selectExpr("*", "node AS label", "false AS mutual")
    )


def _find_multi_label_buckets(labelled: DataFrame) -> DataFrame:
    """Return the buckets with multiple labels, in which nodes outside the most common label probe all other nodes."""
    label_counts = summarize(labelled, "bucket", "label", n="count(*)")
    bucket_stats = summarize(
        label_counts,
        "bucket",
        commonest="max(struct(n, label)).label",
        labels="count(*)",
    )
    probes_expr = (
        "explode(if(label = commonest, array(false), array(false, true))) AS probes"
    )
    return join_skewed(labelled, bucket_stats.where("labels > 1"), "bucket").selectExpr(
        "bucket",
        "node",
        "n_shingles",
        probes_expr,
        "label",
        "label != commonest AS mutual",
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_skewed(
        df, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _find_similarity_edges(
    candidates: DataFrame, similarity: MinHashConfig, tile_weight: int, sides: DataFrame
) -> DataFrame:
    """Return label edges (`a`, `b`) that connect each node flagged by `probes` to all its matches in its `bucket`."""
    sides = stored(sides, "sides")

    def num_blocks_expr(condition: str) -> str:
        return f"int(ceil(sum(least(n_shingles + {NODE_WEIGHT}, {tile_weight})) FILTER (WHERE {condition}) / {tile_weight}))"

    def block_index(is_own_axis: Column, num_blocks_col: str) -> Column:
        return when(is_own_axis, pmod(F.hash("node"), num_blocks_col)).otherwise(
            col("across")
        )

    grid_sizes = summarize(
        sides,
        "bucket",
        rows=num_blocks_expr("probes"),
        columns=num_blocks_expr("NOT probes"),
    )
    grid_nodes = join_skewed(sides, grid_sizes, "bucket").selectExpr(
        "*", "if(probes, columns, rows) AS copies"
    )
    grid_nodes = join_skewed(grid_nodes, candidates.select("node", "signature"), "node")
    tile_key = struct(
        "bucket",
        block_index(col("probes"), "rows").alias("row"),
        block_index(~col("probes"), "columns").alias("column"),
    )
    tiles = grid_nodes.selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS across"
    ).select(
        tile_key.alias("tile"),
        "probes",
        "node",
        "label",
        "mutual",
        "n_shingles",
        "signature",
    )
    schema = f"{TILE_FIELD}, probes boolean, node binary, label binary, partners binary"
    retained = _repartition_by_tile(tiles).mapInArrow(
        partial(_prune_candidates, similarity), schema
    )
    with_texts = join_skewed(retained, candidates.select("node", "text"), "node")
    return _repartition_by_tile(with_texts).mapInArrow(
        partial(_verify_candidates, similarity), "a binary, b binary"
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Partition by tile, probed nodes first. Tiles are CPU-heavy, so a fixed partition count prevents AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "probes", "node"
    )


def _iter_tiles(
    batches: Batches, widest_col: str
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield the probed rows and the probing rows of each tile that has both."""
    rows = (
        row for chunk in split_batches(batches, widest_col) for row in chunk.to_pylist()
    )
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        sides = {
            is_probing: list(side)
            for is_probing, side in groupby(tile_rows, itemgetter("probes"))
        }
        if len(sides) == 2:
            yield sides[False], sides[True]


def _compute_signatures(similarity: MinHashConfig, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        shingle_sets = [
            similarity.shingle_hashes(text) for text in chunk["text"].to_pylist()
        ]
        # A node id is a 128-bit digest of its shingle set. Empty sets use the row key instead, so they stay separate.
        digest_inputs = [
            hashes.tobytes() or str(chunk["key"][k].as_py()).encode()
            for k, hashes in enumerate(shingle_sets)
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "node": pa.array(
                    map(xxhash.xxh3_128_digest, digest_inputs), pa.binary()
                ),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "signature": pa.array(
                    [similarity.signature(s) if len(s) else None for s in shingle_sets],
                    pa.binary(),
                ),
            }
        )


def _prune_candidates(similarity: MinHashConfig, batches: Batches) -> Batches:
    """Keep the rows in pairs that pass signature pruning. A probing row's `partners` is a bitmap of kept probed rows."""

    def iter_retained_rows() -> Iterator[dict]:
        for probed, probing in _iter_tiles(batches, "signature"):
            band = probed[0]["tile"]["bucket"] % 2**BAND_BITS
            nodes, labels, is_mutual, sizes = (
                np.array([row[name] for row in probed])
                for name in ("node", "label", "mutual", "n_shingles")
            )
            signatures = np.frombuffer(
                b"".join(row["signature"] for row in probed), "<u2"
            ).reshape(len(probed), -1)
            pair_mask = np.zeros((len(probing), len(probed)), bool)
            for row_mask, row in zip(pair_mask, probing):
                signature = np.frombuffer(row["signature"], "<u2")
                size = row["n_shingles"]
                # Compare mutually probing nodes only once, and skip sets whose sizes differ too much to be similar.
                is_eligible = (labels != row["label"]) & ~(
                    is_mutual & (nodes < row["node"])
                )
                is_eligible &= similarity.reaches(
                    np.minimum(sizes, size), np.maximum(sizes, size)
                )
                partners = similarity.surviving(
                    signature, signatures, np.flatnonzero(is_eligible)
                )
                row_mask[partners] = ~similarity.met_before(
                    signature, signatures[partners], band
                )
            has_partner = pair_mask.any(axis=0)
            yield from (probed[k] for k in np.flatnonzero(has_partner))
            for k in np.flatnonzero(pair_mask.any(axis=1)):
                yield {
                    **probing[k],
                    "partners": np.packbits(pair_mask[k, has_partner]).tobytes(),
                }

    tile_type = pa.struct(
        [("bucket", pa.int64()), ("row", pa.int32()), ("column", pa.int32())]
    )
    fields = {
        "tile": tile_type,
        "probes": pa.bool_(),
        "node": pa.binary(),
        "label": pa.binary(),
        "partners": pa.binary(),
    }
    return rows_to_batches(iter_retained_rows(), pa.schema(fields))


def _verify_candidates(similarity: MinHashConfig, batches: Batches) -> Batches:
    """Compare the remaining pairs on their full shingle sets and return a spanning forest over the matching labels."""

    def iter_edges() -> Iterator[dict]:
        for probed, probing in _iter_tiles(batches, "text"):
            rows = probed + probing
            shingle_sets = ShingleSetCache(similarity, [row["text"] for row in rows])
            _, group_ids = np.unique(
                [row["label"] for row in rows], return_inverse=True
            )
            for i, row in enumerate(probing, len(probed)):
                partners = np.flatnonzero(
                    np.unpackbits(np.frombuffer(row["partners"], np.uint8))
                )
                while len(partners := partners[group_ids[partners] != group_ids[i]]):
                    for j in shingle_sets.similar(
                        i, partners[:PARTNER_BATCH_SIZE].tolist()
                    ):
                        if group_ids[j] != group_ids[i]:
                            group_ids[group_ids == group_ids[j]] = group_ids[i]
                            yield {"a": row["label"], "b": rows[j]["label"]}
                    partners = partners[PARTNER_BATCH_SIZE:]

    return rows_to_batches(
        iter_edges(), pa.schema({"a": pa.binary(), "b": pa.binary()})
    )
