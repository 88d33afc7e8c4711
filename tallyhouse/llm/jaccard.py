"""Exact Jaccard similarity self-join on the word shingles of documents, using parity sketches.

Every shingle flips one bit of its set's sketch, so shared shingles cancel and the Hamming distance of
two sketches is at most the size of the sets' symmetric difference. If similar sets of some size differ
in at most k shingles, their sketches differ in at most k blocks: by pigeonhole they agree on one of any
k + 1 blocks taken in a common order. Sets are sketched per size band, and the join runs in four steps:

1. Deduplicate documents with identical sets into one node.
2. Keep each node's k + 1 rarest blocks, so that boilerplate generates no candidate pairs, and prune
   nodes that share none of them. Blocks are sparse, and are shuffled as the XOR of their shingle hashes.
3. Partition the remaining nodes into tiles of bounded size, co-locating likely matches.
4. Probe each tile in which a node shares a block. The Hamming distance of folded sketches filters out
   most of the tile's nodes, and the remaining candidates are verified against the full sets.

Shingles are compared as 64-bit hashes. Nothing is capped. Only the list of nodes remaining after step 2
is ever broadcast, and only if its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    apply_batch_udf,
    stage_and_clean_shuffle,
    build_struct_array,
    tidy,
    temp_column_name,
    to_utf8_bytes,
)
from tallyhouse.llm.parcels import PARCEL_SCHEMA, Batches, ShuffleRoute, gathered
from tallyhouse.llm.words import (
    RaggedArray,
    TextBatch,
    sizes_to_bounds,
    sizes_to_group_ids,
    mix64,
    concat_ranges,
    find_run_bounds,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe

# The ratio between the upper bounds of consecutive size bands, and the number of blocks in a sketch
# as a multiple of the minimum that the pigeonhole principle requires.
BAND_SIZE_RATIO = 1.5
BLOCK_COUNT_FACTOR = 1.5

# Target number of nodes per tile. A tile holds fewer if their total shingles exceed SHINGLES_PER_TILE.
TILE_NODES = 256
SHINGLES_PER_TILE = 1 << 18

# ``sketch`` is 2 * node id, plus 1 for the higher of the node's two bands. ``spare`` is how many of the
# sketch's posted blocks may be dropped, and ``shared`` marks blocks the sender knows another sketch has.
_POSTING_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "sketch": pa.int64(),
        "spare": pa.int32(),
        "shared": pa.bool_(),
    }
)
_LINK_SCHEMA = pa.schema(
    dict.fromkeys(["left", "right", "n_common", "n_union"], pa.int64())
)
_LINK_BATCH_SIZE = 10_000
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle has ``shingle_words`` words, split on ASCII whitespace with A to Z lowercased. A shorter
    text forms a single shingle. A null or blank text has no shingles and is never linked.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles have at least one word, and percent runs from 1 to 100"
            )

    def sets(self, texts: TextBatch) -> RaggedArray:
        return texts.lower().words().shingles(self.shingle_words)[0]

    def most_different(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def band_tops(self) -> np.ndarray:
        """Return the upper bound of each size band. A set's larger matches are at most one band higher."""
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                max(
                    int(upper_bounds[-1] * BAND_SIZE_RATIO),
                    upper_bounds[-1] * 100 // self.percent,
                )
            )
        return np.array(upper_bounds)


class JaccardJoin:
    """Finds similarity links between ``documents`` by ``text``, and the connected components they form.

    Every row is a document, so duplicate rows link to each other. A null ``doc_id`` sorts last. Long
    texts are not truncated, empty input gives empty output, and other columns do not affect matching.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._documents = documents
        self._similarity = similarity
        self._texts = documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            to_utf8_bytes("text").alias("text"),
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative_id`` (lowest id with the same set)."""
        return self._per_row(
            self._nodes.selectExpr("digest", "doc_id AS lowest"), "representative_id"
        )

    def links(self) -> DataFrame:
        """Return each link between representatives once: ``left_id``, ``right_id``, ``n_common``, ``n_union``.

        The output is quadratic in the size of a near-duplicate cluster. ``components`` avoids listing it.
        """
        singletons = self._residents.withColumn("label", F.col("node"))
        links = self._verify(
            singletons,
            stage_and_clean_shuffle(self._visits(singletons)),
            every_link=True,
        )
        for side in ("left", "right"):
            links = _shuffle_join(
                links,
                self._nodes.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"),
                side,
            )
        ids = F.array_sort(F.array("left_id", "right_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "n_common", "n_union"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in its component)."""
        return self._per_row(
            self._leaders.selectExpr("digest", "leader.doc_id AS lowest"),
            "component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the lowest id in each component, with all its columns."""
        members = _shuffle_join(self._members, self._leaders, "digest")
        is_representative = F.expr(
            "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
        )
        duplicates = (
            members.groupBy(*_ROW_KEY, is_representative.alias("leads"))
            .count()
            .filter("NOT leads OR count > 1")
        )
        duplicate_col = temp_column_name()
        row_number_col = temp_column_name()
        duplicates = stage_and_clean_shuffle(duplicates).select(
            F.struct("*").alias(duplicate_col)
        )
        join_condition = F.expr(
            f"doc_id <=> {duplicate_col}.doc_id AND xxhash64(text) = {duplicate_col}.text_hash"
        )
        unique_df = self._documents.join(duplicates, join_condition, "left_anti")
        # Use the other columns to break ties between representative rows with the same id and text.
        ties = duplicates.filter(F.col(duplicate_col)["leads"])
        if ties.isEmpty():
            return unique_df
        window = Window.partitionBy(duplicate_col).orderBy(F.to_json(F.struct("*")))
        ranked_df = self._documents.join(ties, join_condition).withColumn(
            row_number_col, F.row_number().over(window)
        )
        return unique_df.union(
            ranked_df.filter(F.col(row_number_col) == 1).drop(
                duplicate_col, row_number_col
            )
        )

    def _per_row(self, lowest_ids: DataFrame, name: str) -> DataFrame:
        joined_df = _shuffle_join(self._members, lowest_ids, "digest", "left")
        return joined_df.select(
            "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias(name)
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Every row's key, with the size and digest of its shingle set."""
        similarity = self._similarity

        def summarize_sets(texts: TextBatch) -> pa.Array:
            sets = similarity.sets(texts)
            return build_struct_array(
                n_shingles=sets.sizes,
                digest=[xxhash.xxh3_128_digest(row) for row in sets],
            )

        set_summary = apply_batch_udf(
            summarize_sets, "n_shingles bigint, digest binary", "text"
        ).alias("set")
        return stage_and_clean_shuffle(
            self._texts.select(*_ROW_KEY, set_summary).select(*_ROW_KEY, "set.*")
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct shingle set, materialized so that the node ids are stable."""
        sets = (
            self._members.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(_representative_row())
        )
        node_id = F.monotonically_increasing_id().alias("node")
        return stage_and_clean_shuffle(
            sets.select(
                node_id, "digest", "n_shingles", "leader.doc_id", "leader.text_hash"
            )
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """The shared blocks among each node's rarest, with the lowest node id that has the block (``hub``)."""
        similarity = self._similarity
        total_shingles = self._nodes.agg(F.sum("n_shingles")).first()[0] or 0
        estimated_postings = (
            2
            * BLOCK_COUNT_FACTOR
            * similarity.most_different(total_shingles, total_shingles)
        )
        route = ShuffleRoute.plan(
            self._texts.sparkSession, _POSTING_SCHEMA, 20 * estimated_postings
        )
        # A sort-merge join also makes the row order deterministic, so a retried task emits the same output.
        texts = join_null_safe(self._texts, self._nodes.hint("merge"), _ROW_KEY).select(
            "node", "text"
        )
        routed_postings = texts.mapInArrow(
            tidy(lambda batches: _route_postings(batches, similarity, route)),
            PARCEL_SCHEMA,
        )
        shared_postings = stage_and_clean_shuffle(
            route.per_bucket(
                routed_postings,
                _filter_shared_postings,
                "block bigint, sketch bigint, spare int",
            )
        )

        block_stats = shared_postings.groupBy("block").agg(
            F.count("*").alias("owners"), F.min("sketch").alias("hub")
        )
        frequency_window = Window.partitionBy("sketch").orderBy(
            F.col("block") >= 0, F.desc("owners"), "block"
        )
        ranked_df = _shuffle_join(shared_postings, block_stats, "block").withColumn(
            "place", F.dense_rank().over(frequency_window)
        )
        return stage_and_clean_shuffle(
            ranked_df.filter("place > spare").selectExpr(
                "block", "sketch DIV 2 AS node", "hub DIV 2 AS hub"
            )
        )

    @cached_property
    def _residents(self) -> DataFrame:
        """The candidate nodes, each with its text, its tile and a typical node of its group (``envoy``)."""
        hubs = self._blocks.groupBy("node").agg(
            F.min("hub").alias("hub"), F.count("*").alias("n_blocks")
        )
        nodes = hubs.join(self._nodes.hint("merge"), "node")
        node_weight = F.greatest(
            F.col("n_shingles") * TILE_NODES, F.lit(SHINGLES_PER_TILE)
        )
        groups = nodes.groupBy("hub").agg(
            F.ceil(F.sum(node_weight) / (TILE_NODES * SHINGLES_PER_TILE)).alias(
                "tiles"
            ),
            F.max(F.struct("n_blocks", "node"))["node"].alias("envoy"),
        )
        tile = F.xxhash64("hub", F.pmod(F.xxhash64("digest"), "tiles")).alias("tile")
        tile_assignments = _shuffle_join(nodes, groups, "hub").select(
            "node", tile, "envoy", *_ROW_KEY
        )
        candidates = join_null_safe(
            self._texts, broadcast_if_small(tile_assignments), _ROW_KEY
        )
        return stage_and_clean_shuffle(
            candidates.select("node", "tile", "envoy", "text").dropDuplicates(["node"])
        )

    def _visits(self, candidates: DataFrame) -> DataFrame:
        """Return the other tiles each node must probe: those where it shares a block with a lower ``label``."""
        node_blocks = stage_and_clean_shuffle(
            _shuffle_join(
                self._blocks, candidates.select("node", "tile", "label"), "node"
            )
        )
        block_tiles = node_blocks.groupBy("block", F.col("tile").alias("home")).agg(
            F.min("label").alias("home_label")
        )
        block_stats = block_tiles.groupBy("block").agg(
            F.min("home_label").alias("lowest"), F.count("*").alias("homes")
        )
        probe_nodes = _shuffle_join(
            node_blocks, block_stats.filter("homes > 1"), "block"
        ).filter("label > lowest")
        probes = _shuffle_join(probe_nodes, block_tiles, "block").filter(
            "home != tile AND home_label < label"
        )
        return probes.select("node", F.col("home").alias("tile")).distinct()

    def _verify(
        self, candidates: DataFrame, visits: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Return verified links between labels in each tile: all of them, or enough to preserve connectivity.

        A tile with many probes is salted, and its own nodes are replicated for each salt value.
        """
        similarity = self._similarity
        salt_counts = visits.groupBy("tile").agg(
            F.ceil(F.count("*") / TILE_NODES).alias("shifts")
        )
        build_side = _shuffle_join(candidates, salt_counts, "tile", "left").withColumns(
            {
                "shift": F.expr("explode(sequence(0, coalesce(shifts, 1) - 1))"),
                "visits": F.lit(False),
            }
        )
        probe_side = _shuffle_join(
            _shuffle_join(visits, salt_counts, "tile"), candidates.drop("tile"), "node"
        ).withColumns(
            {"shift": F.pmod(F.xxhash64("node"), "shifts"), "visits": F.lit(True)}
        )
        combined_df = build_side.unionByName(probe_side).selectExpr(
            "xxhash64(tile, shift) AS meeting",
            "visits",
            "visits OR shift = 0 AS asks",
            "label",
            "text",
        )
        sorted_df = combined_df.repartition("meeting").sortWithinPartitions(
            "meeting", "visits", "label"
        )
        return sorted_df.mapInArrow(
            tidy(lambda batches: _find_links_in_tiles(batches, similarity, every_link)),
            ", ".join(f"{name} bigint" for name in _LINK_SCHEMA.names),
        )

    @cached_property
    def _leaders(self) -> DataFrame:
        """For each shingle set, the representative row of its component.

        In the first pass only each group's ``envoy`` probes other tiles, which connects a near-duplicate
        cluster in linear time. The second pass covers nodes that still share a block with another component.
        """
        singletons = self._residents.withColumn("label", F.col("node"))
        initial_probes = singletons.select(
            F.col("envoy").alias("node"), "tile"
        ).subtract(singletons.select("node", "tile"))
        component_maps = [
            connected_components(
                self._verify(singletons, initial_probes).select("left", "right")
            )
        ]

        candidates = _relabel(singletons, component_maps[0])
        remaining_probes = stage_and_clean_shuffle(self._visits(candidates))
        if not remaining_probes.isEmpty():
            component_maps.append(
                connected_components(
                    self._verify(candidates, remaining_probes).select("left", "right")
                )
            )

        nodes = self._nodes.withColumn("label", F.col("node"))
        for component_map in component_maps:
            nodes = _relabel(nodes, component_map)
        nodes = stage_and_clean_shuffle(nodes.select("digest", "label", *_ROW_KEY))
        return _shuffle_join(
            nodes, nodes.groupBy("label").agg(_representative_row()), "label"
        ).select("digest", "leader")


def _shuffle_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a null-safe sort-merge join, so that adaptive query execution can split skewed keys."""
    return join_null_safe(rows, other.hint("merge"), [key], how)


def _representative_row() -> Column:
    return F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *_ROW_KEY)).alias(
        "leader"
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = _shuffle_join(
        rows, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined_df.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _build_block_postings(
    sets: RaggedArray, node_ids: np.ndarray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Build block postings for each set's sketch in its own band, and in the next if a match can be that large.

    Empty blocks get negative ids, which ranks them last. They are only posted for sketches with too few
    non-empty blocks.
    """
    band_limits = similarity.band_tops()
    max_match_sizes = sets.sizes * 100 // similarity.percent
    base_bands = np.searchsorted(band_limits, sets.sizes)
    band_counts = np.searchsorted(band_limits, max_match_sizes) - base_bands + 1
    set_indices = sizes_to_group_ids(band_counts)
    bands = concat_ranges(base_bands, band_counts)
    sizes = sets.sizes[set_indices]
    max_sizes = band_limits[bands]
    n_required = (
        similarity.most_different(
            sizes, np.minimum(max_match_sizes[set_indices], max_sizes)
        )
        + 1
    )
    n_blocks = np.ceil(
        BLOCK_COUNT_FACTOR * (similarity.most_different(max_sizes, max_sizes) + 1)
    ).astype(np.int64)

    bounds = sizes_to_bounds(n_blocks)
    sketch_indices = sizes_to_group_ids(n_blocks)
    shingles = sets.values[concat_ranges(sets.bounds[set_indices], sizes)]
    block_offsets = (shingles >> np.uint64(34)).view(np.int64) * np.repeat(
        n_blocks, sizes
    ) >> 30
    parities = np.zeros(bounds[-1], np.uint64)
    np.bitwise_xor.at(parities, np.repeat(bounds[:-1], sizes) + block_offsets, shingles)

    is_filled = parities != 0
    block_hashes = mix64(parities ^ mix64(concat_ranges(bands << 48, n_blocks))).view(
        np.int64
    )
    block_ids = np.where(is_filled == (block_hashes >= 0), block_hashes, ~block_hashes)
    n_filled = np.bincount(sketch_indices[is_filled], minlength=len(set_indices))
    n_spare = np.where(n_filled < n_required, n_blocks, n_filled) - n_required
    is_posted = is_filled | (n_filled < n_required)[sketch_indices]
    sketch_ids = 2 * node_ids[set_indices] + bands - base_bands[set_indices]
    sketch_indices = sketch_indices[is_posted]
    columns = [
        block_ids[is_posted],
        sketch_ids[sketch_indices],
        n_spare[sketch_indices].astype(np.int32),
        ~is_filled[is_posted],
    ]
    return pa.record_batch(columns, schema=_POSTING_SCHEMA)


def _mark_shared_blocks(postings: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the postings with duplicate blocks marked as shared, and the index of one posting per block."""
    block_ids = postings["block"].to_numpy()
    sort_order = np.argsort(block_ids)
    run_bounds = find_run_bounds(block_ids[sort_order])
    is_shared = postings["shared"].to_numpy(zero_copy_only=False, writable=True)
    is_shared[sort_order[np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))]] = (
        True
    )
    return (
        postings.set_column(3, "shared", pa.array(is_shared)),
        sort_order[run_bounds[:-1]],
    )


def _route_postings(
    batches: Batches, similarity: SimilarityConfig, route: ShuffleRoute
) -> Batches:
    """Route one posting per block to the block's bucket. The rest, known to be shared, are spread by sketch."""
    posting_batches = (
        _build_block_postings(
            similarity.sets(texts), batch["node"].to_numpy()[rows], similarity
        )
        for batch in batches
        for rows, texts in TextBatch.of(batch["text"]).slices()
    )
    for postings, unique_indices in map(_mark_shared_blocks, gathered(posting_batches)):
        partition_keys = mix64(postings["sketch"].to_numpy()).view(np.int64)
        partition_keys[unique_indices] = postings["block"].to_numpy()[unique_indices]
        yield route.wrap(postings, partition_keys)


def _filter_shared_postings(arrivals: Batches) -> Batches:
    """Yield the postings of a bucket's shared blocks, buffering only one posting per block in memory."""
    buffered = pa.RecordBatch.from_pylist([], _POSTING_SCHEMA)
    for postings in gathered(arrivals):
        postings, unique_indices = _mark_shared_blocks(
            pa.concat_batches([buffered, postings])
        )
        buffered = postings.take(unique_indices)
        yield postings.drop_columns("shared").take(
            np.delete(np.arange(len(postings)), unique_indices)
        )
    yield buffered.drop_columns("shared").filter(buffered["shared"])


class _TileMember(NamedTuple):
    meeting: int
    visits: bool
    asks: bool
    label: int
    shingles: np.ndarray


def _find_links_in_tiles(
    batches: Batches, similarity: SimilarityConfig, every_link: bool
) -> Batches:
    """Yield the links in each salted tile (``meeting``). A tile's own nodes must precede its probes."""

    def iter_members() -> Iterator[_TileMember]:
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).slices():
                columns = [
                    batch[name][rows].to_pylist() for name in _TileMember._fields[:-1]
                ]
                yield from map(_TileMember, *columns, similarity.sets(texts))

    def iter_links() -> Iterator[tuple]:
        for (_, is_probe_side), members in groupby(
            iter_members(), attrgetter("meeting", "visits")
        ):
            if not is_probe_side:
                members = list(members)
                tile = _Tile(members, similarity, every_link)
            for probe in filter(attrgetter("asks"), members):
                yield from tile.links_of(probe)

    links = iter_links()
    while chunk := list(islice(links, _LINK_BATCH_SIZE)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), schema=_LINK_SCHEMA)


def build_parity_sketch(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a parity sketch of ``n_bits`` bits (a multiple of 64). Each shingle flips the bit it hashes to."""
    flip_counts = np.bincount(
        (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


class _Tile:
    """Holds a tile's nodes and their sketches, and tracks the components formed by the links found so far."""

    def __init__(
        self, members: list[_TileMember], similarity: SimilarityConfig, every_link: bool
    ):
        self._residents = members
        self._similarity = similarity
        self._every_link = every_link
        self._labels = np.array([member.label for member in members])
        self._joined = self._labels.copy()
        self._sizes = np.array([len(member.shingles) for member in members])
        self._bits = 64 * (int(self._sizes.mean()) // 16 + 1)
        self._sketches = np.array(
            [build_parity_sketch(member.shingles, self._bits) for member in members]
        )

    def links_of(self, probe: _TileMember) -> Iterator[tuple]:
        shingles, roots = probe.shingles, self._joined
        probe_root = roots[self._labels == probe.label].min(initial=probe.label)
        differing_bits = np.bitwise_count(
            self._sketches ^ build_parity_sketch(shingles, self._bits)
        )
        is_candidate = differing_bits.sum(axis=1) <= self._similarity.most_different(
            len(shingles), self._sizes
        )
        if self._every_link or not probe.visits:
            # Pairs with a higher label are checked when the other node is the probe.
            is_candidate &= self._labels < probe.label
        for index in np.flatnonzero(is_candidate).tolist():
            if roots[index] == probe_root:
                continue
            other_shingles = self._residents[index].shingles
            n_common = np.count_nonzero(
                other_shingles.take(other_shingles.searchsorted(shingles), mode="clip")
                == shingles
            )
            n_union = len(shingles) + len(other_shingles) - n_common
            if 100 * n_common < self._similarity.percent * n_union:
                continue
            # Identify each endpoint by the lowest label in its component, which keeps paths short.
            yield roots[index], probe_root, n_common, n_union
            if not self._every_link:
                probe_root, old_root = sorted((probe_root, roots[index]))
                roots[roots == old_root] = probe_root
