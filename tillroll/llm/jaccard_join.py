"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Texts that share a PartEnum signature are candidates, which are verified against their full shingle
sets. Candidate pairs are never materialized. Instead, texts are compared in tiles of bounded size:

1. Each text is assigned to the block of the first text it shares a signature with. Large blocks are
   split into cells, each with one external text as its pivot. This resolves nearly every connected
   component.
2. If large blocks still span several components, a few representatives of each are compared in the
   same way, iteratively. A huge cluster therefore takes linear time even if a pivot is not in it.
3. If a signature still spans several cells and components, the texts outside its largest component
   probe its other cells. This guarantees complete components, whatever the first two steps found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import list_array, lengths_to_offsets, run_offsets
from tillroll.llm.documents import (
    digest,
    materialize_distinct_texts,
    id_sort_fields,
    keep_rows,
    store,
    sanitize_text,
)
from tillroll.llm.partenum import shingle_sets, compute_signatures
from tillroll.llm.shared_keys import Entries, find_entries_with_shared_key
from tillroll.llm.workers import map_groups, map_slices
from tillroll.operators.components import component_roots
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.skew import aggregate_by_key

TILE_SHINGLES = 1 << 17

# Fixed weight added to each text's shingle count, which bounds the number of texts per tile.
_PER_TEXT_OVERHEAD = 100

# The most frequent shingles are treated as boilerplate. This only affects signature selection.
_MAX_COMMON_SHINGLES = 100_000
_COMMON_MIN_SLICE_COUNT = 3
_COMMON_HASH_BITS = 24

# Maximum cells per pivot within a block, and maximum representatives per component.
_CELLS_PER_PIVOT = 256
_NUM_REPRESENTATIVES = 4

_CELL_KEY = ["block", "part"]
_SUBCELL_KEY = [*_CELL_KEY, "sitting"]
_EDGE_SCHEMA = "node long, other long, shared long, together long"


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each row to its connected component in the similarity graph.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least `percent` percent. A text with fewer than
    `shingle_words` words is a single shingle. Null, empty and blank texts match nothing, not even
    each other.

    Returns:
        `doc_id`; `n_shingles`; `component_id`, the smallest id in the component; and
        `representative_id`, the smallest id with identical text, as used by `jaccard_pairs`.
    """
    return _assign_groups(docs, shingle_words, percent, tile_shingles).select(
        "doc_id",
        "n_shingles",
        col("keeper.id").alias("component_id"),
        col("first_id").alias("representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the row with the smallest id in each `jaccard_groups` component, with all columns.

    Rows with no words are retained. Rows with the same id and text are kept at most once.
    """
    groups = _assign_groups(docs, shingle_words, percent, TILE_SHINGLES)
    return keep_rows(docs, groups.filter(col("keeper") == col("rank")))


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return every similar pair of distinct texts as `doc_id`, `other_id` and `similarity`.

    Each text is identified by the smallest id among its exact duplicates. Unlike `jaccard_groups`,
    the output grows quadratically with component size.
    """
    join = _Join.prepare(docs, shingle_words, percent, tile_shingles)
    members = join.members.join(join.residents, "node")
    edges = join.home_links(every=True).union(
        join.visit_links(members, members, every=True)
    )
    ids = join.texts.select("node", "first_id")
    edges_with_ids = (
        edges.distinct().join(ids, "node").join(ids.toDF("other", "second_id"), "other")
    )
    sorted_ids = array_sort(array("first_id", "second_id"))
    similarity = (col("shared") / col("together")).alias("similarity")
    return edges_with_ids.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), similarity
    )


def jaccard_link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other rows it directly matches.

    Exact duplicates and repeated rows are counted; texts with no words have no matches. Tiles emit
    counts rather than pairs, but runtime is quadratic in a component's number of distinct texts.
    """
    join = _Join.prepare(docs, shingle_words, percent, tile_shingles)
    texts = join.texts.select("node", "digest", "copies").join(join.sizes, "node")
    neighbor_count = when(
        col("n_shingles") > 0, coalesce("alike", "copies") - 1
    ).otherwise(0)
    counts = texts.join(join.rows_alike(), "node", "left").select(
        "digest", neighbor_count.alias("n_links")
    )
    doc_digests = docs.select("doc_id", digest(sanitize_text()).alias("digest"))
    return doc_digests.join(store(counts), "digest").drop("digest")


def _assign_groups(
    docs: DataFrame, shingle_words: int, percent: int, tile_shingles: int
) -> DataFrame:
    """Return each row's sort key (`rank`) and the smallest sort key in its component (`keeper`)."""
    join = _Join.prepare(docs, shingle_words, percent, tile_shingles)
    texts = join.texts.select("node", "digest", "first_id").join(join.sizes, "node")
    texts = _with_group(texts, join.roots())
    min_sort_key = F.min(struct(*id_sort_fields("first_id"), "digest")).alias("keeper")
    assignments = texts.join(aggregate_by_key(texts, ["group"], min_sort_key), "group")

    doc_digests = docs.select("doc_id", digest(sanitize_text()).alias("digest"))
    sort_key = struct(*id_sort_fields("doc_id"), "digest")
    canonical_key = when(col("n_shingles") > 0, col("keeper")).otherwise(sort_key)
    return doc_digests.join(assignments, "digest").withColumns(
        {"rank": sort_key, "keeper": canonical_key}
    )


@dataclass(frozen=True)
class _Join:
    """Materialized intermediate tables for one similarity join.

    Attributes:
        texts: The distinct texts, keyed by `node`.
        sizes: The shingle count (`n_shingles`) of each node.
        members: An inverted index from each shared signature `key` to its nodes.
        residents: The cell assignment (`block`, `part`) and `weight` of each node in `members`.
    """

    texts: DataFrame
    sizes: DataFrame
    members: DataFrame
    residents: DataFrame
    width: int
    percent: int
    tile_shingles: int

    @classmethod
    def prepare(
        cls, docs: DataFrame, width: int, percent: int, tile_shingles: int
    ) -> "_Join":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage must be 1 to 100"
            )
        texts = materialize_distinct_texts(docs)
        nodes = texts.select("node", "text")
        schema = "node long, n_shingles long, common array<struct<shingle: long, texts: long>>"
        profile = store(
            map_slices(nodes, partial(_profile_shingles, width=width), schema)
        )
        sizes = profile.select("node", "n_shingles")
        members = store(_find_shared_signatures(nodes, profile, width, percent))
        cell_assignments = _partition_blocks(members, sizes, tile_shingles)
        return cls(
            texts, sizes, members, cell_assignments, width, percent, tile_shingles
        )

    def roots(self) -> DataFrame:
        """Map each connected non-root `node` to its `root`, the smallest node in its component."""
        roots = component_roots(store(self.home_links()).select("node", "other"))
        roots = self._merge_by_delegates(roots)
        members = self.members.join(_with_group(self.residents, roots), "node")
        cell = struct(*_CELL_KEY)
        group_stats = members.groupBy("key", "group").agg(
            F.count("*").alias("texts"),
            F.min(cell).alias("low"),
            F.max(cell).alias("high"),
        )
        key_stats = aggregate_by_key(
            group_stats,
            ["key"],
            F.max(struct("texts", "group"))["group"].alias("largest"),
            ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("unsettled"),
        )
        unresolved_keys = store(key_stats.filter("unsettled"))
        if unresolved_keys.isEmpty():
            return roots
        members = store(members.join(unresolved_keys, "key"))
        probes = members.filter(col("group") != col("largest"))
        cross_cell_edges = store(self.visit_links(probes, members)).select(
            "node", "other"
        )
        return component_roots(roots.union(cross_cell_edges))

    def pivots(self) -> DataFrame:
        """Return each cell's pivot `node`: the first text of its block or of an earlier cell.

        The cells of a huge block form a tree, so no task has to replicate one text to all of them.
        """
        first_nodes = (
            self.residents.groupBy(_CELL_KEY)
            .agg(F.min("node"))
            .toDF("block", "parent", "node")
        )
        parent = (floor(col("parent") / _CELLS_PER_PIVOT) - 1).alias("parent")
        cells = first_nodes.select("block", col("parent").alias("part"), parent)
        cell_pivots = cells.join(first_nodes, ["block", "parent"], "left")
        return cell_pivots.select(*_CELL_KEY, coalesce("node", "block").alias("node"))

    def home_links(self, every: bool = False) -> DataFrame:
        """Return the edges within each cell, including those to its pivot."""
        tile_assignments = self.residents.select(*_CELL_KEY, "node").union(
            self.pivots()
        )
        return self._verify(tile_assignments, _CELL_KEY, every)

    def visit_links(
        self, probes: DataFrame, members: DataFrame, every: bool = False
    ) -> DataFrame:
        """Return the edges between `probes` and the `members` of their signatures in other cells."""
        probe_side, build_side = self._visits(probes, members)
        return self._verify(probe_side.union(build_side), _SUBCELL_KEY, every)

    def rows_alike(self) -> DataFrame:
        """Count the matching rows (`alike`) for each candidate `node`, including its own copies."""

        def assign_tiles(
            seats: DataFrame, tile_cols: list[str], is_probe: bool, is_counted: bool
        ) -> DataFrame:
            flags = {"asks": lit(is_probe), "counts": lit(is_counted)}
            return _with_tile_id(seats.withColumns(flags), tile_cols)

        members = self.members.join(self.residents, "node")
        probe_side, build_side = self._visits(members, members)
        tile_assignments = (
            assign_tiles(
                self.residents.select(*_CELL_KEY, "node"),
                _CELL_KEY,
                is_probe=True,
                is_counted=True,
            )
            .union(
                assign_tiles(probe_side, _SUBCELL_KEY, is_probe=True, is_counted=False)
            )
            .union(
                assign_tiles(build_side, _SUBCELL_KEY, is_probe=False, is_counted=True)
            )
        )
        kernel = partial(_count_tile_neighbors, width=self.width, percent=self.percent)
        counts = map_groups(
            self._filled(tile_assignments, "copies"),
            "tile",
            kernel,
            "node long, alike long",
        )
        return counts.groupBy("node").agg(F.sum("alike").alias("alike"))

    def _merge_by_delegates(self, roots: DataFrame) -> DataFrame:
        """Merge components by comparing their representatives.

        Iterates as long as each round needs at least 25% fewer representatives than the last.
        """
        split_blocks = aggregate_by_key(self.residents.filter("part > 0"), ["block"])
        split_block_nodes = self.residents.join(split_blocks, "block").select("node")
        has_multiple_roots = (F.min("root") != F.max("root")).alias("mixed")
        prev_count = math.inf
        while True:
            connected_nodes = roots.join(split_block_nodes, "node")
            representatives = top_n_per_group(
                connected_nodes,
                ["root"],
                [xxhash64("node")],
                _NUM_REPRESENTATIVES,
                "rank",
            )
            signatures = self.members.join(store(representatives), "node")
            multi_root_keys = aggregate_by_key(
                signatures, ["key"], has_multiple_roots
            ).filter("mixed")
            members = store(
                signatures.join(multi_root_keys, "key").select("key", "node")
            )
            count = members.select("node").distinct().count()
            if not 0 < count <= 0.75 * prev_count:
                return roots
            cell_assignments = _partition_blocks(
                members, self.sizes, self.tile_shingles
            )
            edges = store(
                replace(self, members=members, residents=cell_assignments).home_links()
            )
            roots = component_roots(roots.union(edges.select("node", "other")))
            prev_count = count

    def _visits(
        self, probes: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probe-side and build-side nodes of each subcell.

        A probe is paired with each build-side node at most once. Routing is computed per cell pair,
        since the texts in a cell share most of their many signatures. Every probe from a cell is
        then replicated to all of that cell's target cells.
        """
        cell = struct(*_CELL_KEY)
        source_cells = probes.select("key", cell.alias("home")).distinct()
        cell_pairs = source_cells.join(
            members.select("key", *_CELL_KEY).distinct(), "key"
        )
        routes = cell_pairs.filter(col("home") != cell).drop("key").distinct()
        routed_probes = (
            probes.select(cell.alias("home"), "node", "weight")
            .distinct()
            .join(routes, "home")
        )
        probe_side = store(
            _split_by_weight(
                store(routed_probes.drop("home")),
                _CELL_KEY,
                "sitting",
                self.tile_shingles,
            )
        )
        subcells = probe_side.select(_SUBCELL_KEY).distinct()
        build_side = (
            members.select(*_CELL_KEY, "node").distinct().join(subcells, _CELL_KEY)
        )
        return probe_side.select(*_SUBCELL_KEY, "node"), build_side.select(
            *_SUBCELL_KEY, "node"
        )

    def _verify(self, seats: DataFrame, tile_cols: list[str], every: bool) -> DataFrame:
        kernel = partial(
            _find_tile_edges, width=self.width, percent=self.percent, every=every
        )
        return map_groups(
            self._filled(_with_tile_id(seats, tile_cols)), "tile", kernel, _EDGE_SCHEMA
        )

    def _filled(self, seats: DataFrame, *extra_cols: str) -> DataFrame:
        """Join `text` and `extra_cols` onto the tile assignments and repartition by `tile`."""
        with_digest = store(
            seats.distinct().join(
                self.texts.select("node", "digest", *extra_cols), "node"
            )
        )
        with_text = with_digest.join(
            self.texts.select("digest", "text"), "digest"
        ).drop("digest")
        return with_text.repartition("tile")


def _partition_blocks(
    members: DataFrame, sizes: DataFrame, tile_shingles: int
) -> DataFrame:
    key_blocks = aggregate_by_key(members, ["key"], F.min("node").alias("block"))
    node_blocks = aggregate_by_key(
        members.join(key_blocks, "key"), ["node"], F.min("block").alias("block")
    )
    weight = (col("n_shingles") + _PER_TEXT_OVERHEAD).alias("weight")
    weighted_nodes = store(
        node_blocks.join(sizes, "node").select("node", "block", weight)
    )
    return store(_split_by_weight(weighted_nodes, ["block"], "part", tile_shingles))


def _with_tile_id(seats: DataFrame, tile_cols: list[str]) -> DataFrame:
    return seats.withColumn("tile", xxhash64(*tile_cols)).drop(*tile_cols)


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    with_root = nodes.join(roots, "node", "left")
    return with_root.withColumn("group", coalesce("root", "node")).drop("root")


def _split_by_weight(
    nodes: DataFrame, keys: list[str], column: str, target_weight: int
) -> DataFrame:
    """Add `column`, hashing each key's nodes into buckets of roughly `target_weight` or less."""
    bucket_counts = aggregate_by_key(
        nodes, keys, ceil(F.sum("weight") / target_weight).alias("shares")
    )
    bucket_id = pmod(xxhash64("node", *keys), "shares")
    return nodes.join(bucket_counts, keys).withColumn(column, bucket_id).drop("shares")


def _profile_shingles(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each text's shingle count, with the batch's common shingles in the last row."""
    sets = shingle_sets(batch["text"], width)
    shingles, doc_freqs = np.unique(
        np.concatenate(sets).view(np.int64), return_counts=True
    )
    common = pa.StructArray.from_arrays([shingles, doc_freqs], ["shingle", "texts"])
    common = common.filter(doc_freqs >= _COMMON_MIN_SLICE_COUNT)
    return pa.record_batch(
        {
            "node": batch["node"],
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "common": list_array(common, np.array([0] * len(sets) + [len(common)])),
        }
    )


def _find_shared_signatures(
    nodes: DataFrame, profile: DataFrame, width: int, percent: int
) -> DataFrame:
    counts = (
        profile.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("n"))
    )
    top_shingles = counts.orderBy(desc("n"), "shingle").limit(_MAX_COMMON_SHINGLES)
    slots = top_shingles.select(
        shiftrightunsigned("shingle", 64 - _COMMON_HASH_BITS)
    ).toArrow()
    common_slots = nodes.sparkSession.sparkContext.broadcast(slots.column(0).to_numpy())

    def compute_batch_signatures(batch: pa.RecordBatch) -> Entries:
        is_uncommon = np.ones(1 << _COMMON_HASH_BITS, bool)
        is_uncommon[common_slots.value] = False
        keys = [
            (
                compute_signatures(
                    shingles,
                    is_uncommon[shingles >> np.uint64(64 - _COMMON_HASH_BITS)],
                    percent,
                )
                if len(shingles)
                else shingles
            )
            for shingles in shingle_sets(batch["text"], width)
        ]
        node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, keys)))
        return {"key": np.concatenate(keys), "node": node_ids}

    total_shingles = profile.agg(F.sum("n_shingles")).first()[0] or 0
    return find_entries_with_shared_key(
        nodes,
        compute_batch_signatures,
        {"node": "long"},
        3 * total_shingles * (100 - percent) // percent,
    )


class _Tile:
    """The shingle sets of one tile, indexed for one-against-all comparisons."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        self._offsets = lengths_to_offsets(self.sizes)
        self._distinct, self._ids = np.unique(np.concatenate(sets), return_inverse=True)

    def overlaps(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at `index` with every set."""
        mask = np.zeros(len(self._distinct), np.int32)
        mask[self._ids[self._offsets[index] : self._offsets[index + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            mask[self._ids], self._offsets[:-1], dtype=np.int64
        )
        return intersection_sizes, self.sizes + self.sizes[index] - intersection_sizes


def _iter_tiles(seats: pa.RecordBatch, width: int) -> Iterator[tuple[slice, _Tile]]:
    sets = shingle_sets(seats["text"], width)
    for start, end in pairwise(run_offsets(seats["tile"].to_numpy()).tolist()):
        yield slice(start, end), _Tile(sets[start:end])


def _find_tile_edges(
    seats: pa.RecordBatch, width: int, percent: int, every: bool
) -> pa.RecordBatch:
    nodes = seats["node"].to_numpy()
    edges = [np.empty((4, 0), np.int64)]
    for rows, tile in _iter_tiles(seats, width):
        edges += _traverse_tile(tile, nodes[rows], percent, every)
    return pa.record_batch(
        list(np.hstack(edges)), ["node", "other", "shared", "together"]
    )


def _count_tile_neighbors(
    seats: pa.RecordBatch, width: int, percent: int
) -> pa.RecordBatch:
    is_probe, is_counted = (
        seats[flag].to_numpy(zero_copy_only=False) for flag in ("asks", "counts")
    )
    copies = seats["copies"].to_numpy() * is_counted
    match_counts = np.zeros(seats.num_rows, np.int64)
    for rows, tile in _iter_tiles(seats, width):
        for index in np.flatnonzero(is_probe[rows]).tolist():
            intersection_sizes, union_sizes = tile.overlaps(index)
            match_counts[rows.start + index] = copies[rows] @ (
                100 * intersection_sizes >= percent * union_sizes
            )
    return pa.record_batch({"node": seats["node"], "alike": match_counts}).filter(
        match_counts > 0
    )


def _traverse_tile(
    tile: _Tile, nodes: np.ndarray, percent: int, every: bool
) -> Iterator[np.ndarray]:
    """Yield all of a tile's edges if `every` is true, otherwise only a spanning forest."""
    unvisited, stack = np.ones(len(nodes), bool), []
    while unvisited.any():
        current = stack.pop() if stack else int(unvisited.argmax())
        unvisited[current] = False
        intersection_sizes, union_sizes = tile.overlaps(current)
        neighbors = np.flatnonzero(
            unvisited & (100 * intersection_sizes >= percent * union_sizes)
        )
        if not every:
            unvisited[neighbors] = False
            stack += neighbors.tolist()
        endpoints = np.minimum(nodes[current], nodes[neighbors]), np.maximum(
            nodes[current], nodes[neighbors]
        )
        yield np.stack(
            [*endpoints, intersection_sizes[neighbors], union_sizes[neighbors]]
        )
