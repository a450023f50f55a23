"""Near-duplicate document detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Documents with identical shingle sets are deduplicated first. LSH buckets with the same minimum ``doc_id`` form a
*candidate group*, so every candidate pair falls within a group. Each group is split into blocks of bounded size.
A task compares the full shingle sets within a block and returns only the connected components, so pairs are never
materialized as rows. If a group spans several blocks, only members outside its largest component are then compared
with all other members, block by block, which keeps the cost linear for large near-duplicate clusters. Large groups
of non-duplicates, such as pages sharing a template, are first regrouped by prefix filtering with no loss of recall.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pumpledger.llm.ragged import Ragged, gather_spans
from pumpledger.llm.skew import broadcast_if_small, with_leader, with_group_aggregates
from pumpledger.llm.superminhash import Banding, band_keys, choose_banding, shingle_sets
from pumpledger.llm.texts import map_texts, chunk_text_batches, whole_text
from pumpledger.llm.union_find import UnionFind, merge_groups
from pumpledger.session import materialize

# Fixed overhead added to each document's shingle count, which also caps the number of short documents per block.
_DOCUMENT_WEIGHT = 512
# Above this many blocks outside a group's largest component, regrouping is cheaper than cross-block comparison.
_MOST_STRAY_PARTS = 4


class _DedupConfig(NamedTuple):
    """Shingle width, Jaccard similarity threshold and block size limit."""

    width: int
    threshold: Fraction
    block_shingles: int

    def weight(self) -> Column:
        return least(
            col("n_shingles") + _DOCUMENT_WEIGHT, lit(self.block_shingles)
        ).alias("weight")

    def blocks_for(self, load: Column) -> Column:
        return ceil(load / self.block_shingles)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    miss_rate: float = 1e-6,
    block_shingles: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Each connected
    component is identified by its minimum ``doc_id``, and that document is kept. Every match is verified on the
    full sets; LSH misses a pair exactly at the threshold with probability at most ``miss_rate``.
    ``block_shingles`` bounds per-task memory and doesn't change which candidates are compared.

    Text that is null or contains no words has no shingles and never matches. Rows with a null ID never match either;
    they are kept with a null component. Rows with the same ID count as one document. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    rule = _DedupConfig(
        shingle_words, Fraction(threshold).limit_denominator(), block_shingles
    )
    banding = choose_banding(threshold, bands, miss_rate)
    texts = docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
    signature_fn = partial(_compute_signatures, width=shingle_words, banding=banding)
    signatures = materialize(
        texts.mapInArrow(
            signature_fn,
            "doc_id long, n_shingles long, set_hash binary, bands array<long>",
        )
    )

    valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = materialize(
        with_leader(valid_signatures.select("doc_id", "set_hash"), "set_hash", "doc_id")
    )
    unique_signatures = valid_signatures.join(
        broadcast_if_small(exact_duplicates.where("doc_id != leader")),
        ["doc_id", "set_hash"],
        "anti",
    )
    members = materialize(_build_candidate_groups(unique_signatures, banding, rule))
    candidates = materialize(
        texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "semi")
    )

    exact_edges = exact_duplicates.select(
        col("doc_id").alias("node"), col("leader").alias("root")
    )
    components = materialize(
        merge_groups(
            _verify(candidates, _assign_blocks(members), rule).union(exact_edges)
        )
    )
    if not (multi_block_members := members.where("blocks > 1")).isEmpty():
        components = _merge_cross_block_links(
            multi_block_members, components, candidates, rule
        )

    labelled = _with_component(signatures.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest ID in each group from :func:`near_duplicate_groups`, with all its columns.

    Rows with the same non-null ID and the same text are deduplicated to one row.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    id_stats = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("doc_id").alias("copies")
    )
    duplicate_ids = materialize(id_stats.where("NOT kept OR copies > 1"))
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    if not (repeated_ids := duplicate_ids.where("kept")).isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "set_hash": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "bands": band_keys(sets, banding).to_lists(),
            }
        )


def _build_candidate_groups(
    signatures: DataFrame, banding: Banding, rule: _DedupConfig
) -> DataFrame:
    """Return each candidate group's members (``leader``, ``doc_id``, ``weight``) and its number of ``blocks``."""
    band_collisions = with_leader(
        signatures.select("doc_id", rule.weight(), explode("bands").alias("band")),
        "band",
        "doc_id",
    )
    members = (
        band_collisions.groupBy("doc_id", "weight")
        .agg(count("*").alias("shared"), collect_set("leader").alias("leaders"))
        .where(col("shared") >= banding.shared)
        .select(explode("leaders").alias("leader"), "doc_id", "weight")
    )
    with_totals = with_group_aggregates(
        members,
        ["leader"],
        "doc_id",
        "size > 1",
        size=(F.sum, lit(1)),
        load=(F.sum, "weight"),
    )
    return with_totals.select(
        "leader", "doc_id", "weight", rule.blocks_for(col("load")).alias("blocks")
    )


def _block_index(count_col: str) -> Column:
    """Hash a member to a block, salted by leader so overlapping groups connect a cluster across block boundaries."""
    return pmod(xxhash64("leader", "doc_id"), col(count_col))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its candidate group, and replicate the leader to every block."""
    all_indices = sequence(lit(0), col("blocks") - 1)
    block_indices = when(col("doc_id") == col("leader"), all_indices).otherwise(
        array(_block_index("blocks"))
    )
    assignments = members.select(
        "doc_id", "leader", explode(block_indices).alias("place")
    )
    return assignments.select("doc_id", xxhash64("leader", "place").alias("block"))


def _merge_cross_block_links(
    members: DataFrame, components: DataFrame, texts: DataFrame, rule: _DedupConfig
) -> DataFrame:
    """Merge components connected by matches between different blocks of a candidate group."""
    unresolved = _find_unresolved_groups(members, components, rule)
    if unresolved.isEmpty():
        return components
    needs_regrouping = col("stray_parts") > _MOST_STRAY_PARTS
    if not (to_regroup := unresolved.where(needs_regrouping)).isEmpty():
        regrouped = _group_by_prefix_filter(
            texts.join(to_regroup, "doc_id", "semi"), rule
        )
        unresolved = unresolved.where(~needs_regrouping).union(
            _find_unresolved_groups(regrouped, components, rule)
        )
    return merge_groups(
        _verify(texts, _build_cross_block_pairs(unresolved), rule).union(components)
    )


def _find_unresolved_groups(
    members: DataFrame, components: DataFrame, rule: _DedupConfig
) -> DataFrame:
    """Return the members of candidate groups that span more than one component.

    ``strays`` flags members outside the group's largest component. ``stray_parts`` and ``settled_parts`` are
    the numbers of blocks needed for the members outside and inside that component, respectively.
    """
    labelled = _with_component(members.select("leader", "doc_id", "weight"), components)
    with_component_load = materialize(
        with_group_aggregates(
            labelled, ["leader", "component_id"], "doc_id", load=(F.sum, "weight")
        )
    )
    aggregates = {
        "top": (F.max, struct("load", "component_id")),
        "whole": (F.sum, "weight"),
    }
    return materialize(
        with_group_aggregates(
            with_component_load, ["leader"], "doc_id", "whole > top.load", **aggregates
        ).select(
            "leader",
            "doc_id",
            (col("component_id") != col("top.component_id")).alias("strays"),
            rule.blocks_for(col("whole") - col("top.load")).alias("stray_parts"),
            rule.blocks_for(col("top.load")).alias("settled_parts"),
        )
    )


def _build_cross_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Partition each group and build a comparison block for each pair of its partitions.

    Pairs entirely within the largest component are skipped. Partitions outside it are numbered first.
    """
    is_outside_largest = col("strays")
    own_partition = when(is_outside_largest, _block_index("stray_parts")).otherwise(
        col("stray_parts") + _block_index("settled_parts")
    )
    paired_partitions = sequence(
        lit(0),
        col("stray_parts")
        + when(is_outside_largest, col("settled_parts")).otherwise(0)
        - 1,
    )
    return (
        unresolved.select(
            "doc_id",
            "leader",
            own_partition.alias("own"),
            explode(paired_partitions).alias("other"),
        )
        .where("own != other")
        .select(
            "doc_id",
            xxhash64("leader", least("own", "other"), greatest("own", "other")).alias(
                "block"
            ),
        )
    )


def _group_by_prefix_filter(texts: DataFrame, rule: _DedupConfig) -> DataFrame:
    """Build candidate groups covering every matching pair in ``texts`` using prefix filtering (Xiao et al., 2008).

    At threshold t, matching sets overlap in at least a fraction t of the larger and 2t / (1 + t) of the smaller.
    With shingles sorted by ascending frequency, the suffix starting at their rarest shared shingle must therefore
    cover at least that fraction of each set.
    """
    width, threshold, _ = rule

    def compute_int64_shingles(text_batch: pa.Array) -> pa.Array:
        sets = shingle_sets(text_batch, width)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("remaining") * min_overlap.denominator
            >= col("n_shingles") * min_overlap.numerator
        )

    sets = materialize(
        texts.select(
            "doc_id",
            map_texts("text", compute_int64_shingles, "array<long>").alias("set"),
        ).distinct()
    )
    with_set_stats = sets.withColumns(
        {"set_hash": xxhash64("set"), "n_shingles": array_size("set").cast("long")}
    )
    shingles = with_set_stats.withColumn("shingle", explode("set")).drop("set")
    shared_shingles = with_group_aggregates(
        shingles, ["shingle"], "doc_id", "uses > 1", uses=(F.sum, lit(1))
    )
    frequency_window = Window.partitionBy("doc_id", "set_hash").orderBy(
        desc("uses"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    prefixes = materialize(ranked.where(is_in_prefix(threshold)))
    aggregates = {
        "leader": (F.min, "doc_id"),
        "of_smaller": (bool_or, is_in_prefix(2 * threshold / (1 + threshold))),
    }
    buckets = with_group_aggregates(
        prefixes, ["shingle"], "doc_id", "of_smaller", **aggregates
    )
    return buckets.select("leader", "doc_id", rule.weight()).distinct()


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _verify(texts: DataFrame, blocks: DataFrame, rule: _DedupConfig) -> DataFrame:
    """Return the connected components (``node``, ``root``) within each block, using exact Jaccard similarity."""
    width, threshold, _ = rule

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in chunk_text_batches(batches):
            yield from zip(
                batch["block"].to_numpy(),
                batch["doc_id"].to_numpy(),
                shingle_sets(batch["text"], width),
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, ids, sets = zip(*rows)
            ids = np.array(ids)
            roots = cluster_similar_sets(sets, threshold)
            if (has_match := np.bincount(roots)[roots] > 1).any():
                yield pa.record_batch(
                    {"node": ids[has_match], "root": ids[roots[has_match]]}
                )

    partitioned = texts.join(broadcast_if_small(blocks), "doc_id").repartition("block")
    return partitioned.sortWithinPartitions("block", "doc_id").mapInArrow(
        verify_partition, "node long, root long"
    )


def cluster_similar_sets(
    sets: tuple[np.ndarray, ...], threshold: Fraction
) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking sets with Jaccard similarity >= ``threshold``.

    Each set is encoded as its symmetric difference from the elements present in a majority of sets. This preserves
    pairwise distances and makes near-duplicates sparse, so an inverted index of the differences can count one set's
    overlap with all others at once.
    """
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority_elements = elements[counts * 2 > len(sets)]
    diffs = [
        np.setxor1d(shingle_set, majority_elements, assume_unique=True)
        for shingle_set in sets
    ]
    index = Ragged.from_lengths(np.concatenate(diffs), [len(diff) for diff in diffs])
    order = np.argsort(index.values)
    sorted_elements = index.values[order]
    set_ids = index.owners[order]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    diff_sizes = index.lengths

    union_find = UnionFind(len(sets))
    for set_id, diff in enumerate(diffs[:-1]):
        starts = np.searchsorted(sorted_elements, diff)
        overlapping_ids = gather_spans(
            set_ids, starts, np.searchsorted(sorted_elements, diff, "right") - starts
        ).values
        distance = (
            len(diff)
            + diff_sizes
            - 2 * np.bincount(overlapping_ids, minlength=len(sets))
        )
        size_sums = sizes[set_id] + sizes
        is_similar = (size_sums - distance) * threshold.denominator >= (
            size_sums + distance
        ) * threshold.numerator
        union_find.union(set_id, np.flatnonzero(is_similar))
    return union_find.roots()
