"""Group near-duplicate documents into classes by the exact Jaccard similarity of their word shingles.

Every similar pair ends up in the same class, without enumerating all pairs in a duplicate group:

1. Count PartEnum signatures and filter out documents with too many unshared ones to have a match.
2. Deduplicate identical shingle sets. For each set, probe just enough of its rarest signatures to
   guarantee a hit (prefix filtering), pairing it with one other set per signature. These candidate
   pairs connect all similar sets.
3. Verify each set's top candidate, which merges most duplicate groups in linear time.
4. Compute connected components of the top candidate pairs, verified or not. The sets with
   candidates in the same component form a cluster.
5. Reduce the sets of a large cluster to their differences from a consensus set. Sets with few
   differences are provably similar to the one closest to it, and are linked to that one in linear time.
6. Compare each cluster's remaining classes exactly, in tiles (block pairs) of bounded size.

Optionally, the same tiling counts the links within each class, again without enumerating them.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from deedmark.errors import ConfigurationError
from deedmark.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    shingle_hashes,
    unpack_strings,
    word_hashes,
)
from deedmark.llm.columns import temp_column_name
from deedmark.llm.components import connected_components, relabel
from deedmark.llm.partenum import PartEnum
from deedmark.llm.workers import make_arrow_udf, map_text_batches
from deedmark.sources.storage import working_folder
from deedmark.sources.tables import materialize_table

# Target weight of one side of a tile. A set's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT = 500_000
SET_WEIGHT = 30
# Tiles are compared in batches to avoid holding all of their pairs in memory.
SETS_PER_BATCH = 256
# Above this frequency on both sides, a shingle is cheaper as a matrix column than as a list of pairs.
FREQUENT_SHARE = 1 / 32


def _shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return shingle_hashes(word_hashes(pc.ascii_lower(texts)), shingle_words).distinct()[
        0
    ]


def _build_postings(sets: RaggedArray, scheme: PartEnum) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of signature, set index, guest flag (0 or 1) and dispensable signature count."""
    columns = []
    for is_guest in (False, True):
        signatures, dispensable = scheme.signatures(sets, is_guest)
        set_indices = signatures.owners
        columns.append(
            (
                signatures.values,
                set_indices,
                np.full(len(set_indices), int(is_guest)),
                dispensable[set_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*columns)))


def _prefilter_documents(
    texts: DataFrame, shingle_words: int, scheme: PartEnum, folder: str
) -> DataFrame:
    """Return every row's `doc_id` and `n_shingles`, with `digest` and `shingles` null unless it can have a match."""

    def compute_signatures(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        signatures, set_indices, is_guest, _ = _build_postings(
            _shingle_sets(batch["text"], shingle_words), scheme
        )
        doc_id, version = (
            batch[name].to_numpy()[set_indices] for name in ("doc_id", "version")
        )
        return {
            "signature": signatures,
            "doc_id": doc_id,
            "holder": 2 * version + is_guest,
        }

    def prefilter_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        sets = _shingle_sets(batch["text"], shingle_words)
        can_match_home = scheme.can_have_partner(
            sets.sizes, False, batch["at_home"].fill_null(0).to_numpy()
        )
        can_match_guest = scheme.can_have_partner(
            sets.sizes, True, batch["as_guest"].fill_null(0).to_numpy()
        )
        shingles = pc.if_else(
            pc.and_(can_match_home | can_match_guest, batch["doc_id"].is_valid()),
            sets.as_binary(),
            None,
        )
        digests = [
            packed and xxh3_128_digest(packed) for packed in shingles.to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": digests,
            "shingles": shingles,
        }

    has_guest_bit = F.col("holder") % 2 == 1
    unshared_counts = (
        map_text_batches(
            texts.dropna(subset="doc_id"),
            compute_signatures,
            "signature bigint, doc_id bigint, holder bigint",
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("holder").alias("holder"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id", F.shiftright("holder", 1).alias("version"))
        .agg(
            F.count_if(~has_guest_bit).alias("at_home"),
            F.count_if(has_guest_bit).alias("as_guest"),
        )
    )
    texts_with_counts = texts.join(
        materialize_table(unshared_counts, folder), ["doc_id", "version"], "left"
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles binary"
    return materialize_table(
        map_text_batches(texts_with_counts, prefilter_batch, schema), folder
    )


def _find_candidate_pairs(sets: DataFrame, scheme: PartEnum, folder: str) -> DataFrame:
    """Pair each `set_id` with the smallest set id (`other`) that has each of its rarest signatures.

    `strength` is the number of signatures that produced the pair. All sets rank signatures in the
    same order. Only dispensable signatures precede the first one that two similar sets share, so
    both sets probe it and reach the same candidate.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        signatures, set_indices, is_guest, dispensable = _build_postings(
            unpack_strings(batch["shingles"], np.uint64), scheme
        )
        set_id = batch["set_id"].to_numpy()[set_indices]
        return {
            "signature": signatures,
            "set_id": set_id,
            "guest": is_guest,
            "dispensable": dispensable,
        }

    schema = "signature bigint, set_id bigint, guest bigint, dispensable bigint"
    postings = map_text_batches(
        sets.select("set_id", "shingles"),
        compute_signatures,
        schema,
        text_col="shingles",
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("other")
    )
    rarity_window = Window.partitionBy("set_id", "guest").orderBy(
        F.asc_nulls_first("holders"), "signature"
    )
    candidates = (
        postings.join(
            materialize_table(signature_stats.filter(F.col("holders") > 1), folder),
            "signature",
            "left",
        )
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter(
            (F.col("rarity") <= F.col("dispensable") + 1)
            & (F.col("other") != F.col("set_id"))
        )
        .groupBy("set_id", "other")
        .agg(F.count("*").alias("strength"))
    )
    return materialize_table(candidates, folder)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the (`set_id`, `other`) pairs that meet the similarity threshold."""

    def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (
            [np.frombuffer(packed, np.uint64) for packed in side.to_pylist()]
            for side in (left, right)
        )
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in zip(*sides)
        ]
        return pa.array(scheme.is_similar(*np.array(sizes).T))

    set_shingles = sets.select("set_id", "shingles")
    is_similar = make_arrow_udf(pairs.sparkSession, check_similarity, "boolean")
    joined = pairs.join(set_shingles, "set_id").join(
        set_shingles.toDF("other", "other_shingles"), "other"
    )
    return joined.filter(is_similar("shingles", "other_shingles")).select(
        "set_id", "other"
    )


def _intersection_sizes(
    left: RaggedArray, right: RaggedArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice for each batch of left sets, with their intersection sizes against every right set.

    Frequent elements are counted by multiplying incidence matrices, and rare ones with an inverted index.
    """
    n_left = len(left.sizes)
    n_right = len(right.sizes)
    elements, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.values)])
    left_freq, right_freq = (
        np.bincount(side, minlength=len(elements)) for side in (left_codes, right_codes)
    )
    is_frequent = (left_freq > FREQUENT_SHARE * n_left) & (
        right_freq > FREQUENT_SHARE * n_right
    )
    columns = sizes_to_offsets(is_frequent)

    def build_incidence_matrix(
        n_sets: int, set_indices: np.ndarray, element_codes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_sets, columns[-1]), np.float32 if columns[-1] < 2**24 else np.float64
        )
        matrix[
            set_indices[is_frequent[element_codes]],
            columns[element_codes[is_frequent[element_codes]]],
        ] = 1
        return matrix

    left_set_indices = left.owners
    right_matrix = build_incidence_matrix(n_right, right.owners, right_codes).T
    postings = right.owners[np.argsort(right_codes)]
    posting_offsets = sizes_to_offsets(right_freq)
    n_postings = right_freq * ~is_frequent
    for start in range(0, n_left, SETS_PER_BATCH):
        stop = min(start + SETS_PER_BATCH, n_left)
        entries = slice(left.offsets[start], left.offsets[stop])
        set_indices, element_codes = (
            left_set_indices[entries] - start,
            left_codes[entries],
        )
        counts = (
            (
                build_incidence_matrix(stop - start, set_indices, element_codes)
                @ right_matrix
            )
            .astype(np.int64)
            .ravel()
        )
        matches = postings[
            concat_ranges(posting_offsets[element_codes], n_postings[element_codes])
        ]
        np.add.at(
            counts,
            np.repeat(set_indices * n_right, n_postings[element_codes]) + matches,
            1,
        )
        yield slice(start, stop), counts.reshape(stop - start, n_right)


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_blocks)


def _tiles(
    members: DataFrame, block: Column, n_facing: Column, *carried: str
) -> GroupedData:
    """Group the sets of each `cluster` into tiles, pairing their `block` with each of the first `n_facing` blocks."""
    return (
        members.withColumn("block", block)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_facing - 1)))
        .withColumns(
            {"left": F.least("block", "facing"), "right": F.greatest("block", "facing")}
        )
        .select("cluster", "left", "right", "block", *carried, "n_shingles", "shingles")
        .groupBy("cluster", "left", "right")
    )


def _split_tile(tile: pa.Table) -> list[pa.Table]:
    return [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    ]


def _compare_sides(
    sides: list[pa.Table], scheme: PartEnum
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice for each batch of a tile's left sets, with a boolean similarity matrix against its right sets.

    `shingles` may hold symmetric differences from any common reference set, as this preserves pairwise distances.
    """
    shingle_sets = [
        unpack_strings(side["shingles"].combine_chunks(), np.uint64) for side in sides
    ]
    left_excess, right_excess = (
        scheme.excess(sets.sizes, side["n_shingles"].to_numpy())
        for sets, side in zip(shingle_sets, sides)
    )
    for batch_slice, n_shared in _intersection_sizes(*shingle_sets):
        yield batch_slice, left_excess[
            batch_slice, None
        ] + right_excess <= n_shared * scheme.excess(2, 0)


def _tile_links(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Link each class in a tile to the smallest class connected to it, using union-find over the similar pairs."""
    sides = _split_tile(tile)
    classes = np.unique(tile["class"].to_numpy())
    left, right = (np.searchsorted(classes, side["class"].to_numpy()) for side in sides)
    root = np.arange(len(classes))
    for batch_slice, is_similar in _compare_sides(sides, scheme):
        rows, columns = np.divmod(
            np.flatnonzero(is_similar & (root[left[batch_slice], None] != root[right])),
            len(right),
        )
        src, dst = left[batch_slice][rows], right[columns]
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
    is_linked = classes[root] != classes
    return pa.table({"class": classes[is_linked], "other": classes[root][is_linked]})


def _diff_from_consensus(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, folder: str
) -> DataFrame:
    """Return members of multi-class clusters, with `shingles` as their symmetric difference from the consensus set.

    The consensus set holds the shingles found in most members of the cluster's first block, and is
    empty for single-block clusters. The choice of set affects only speed, not the resulting links.
    `excess` is computed from the differences.
    """

    def compute_consensus(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique_counts(
            unpack_strings(block["shingles"].combine_chunks(), np.uint64).values
        )
        return pa.table(
            {
                "cluster": block["cluster"][:1],
                "typical": [shingles[2 * counts > len(block)].tobytes()],
            }
        )

    def compute_differences(batch: pa.RecordBatch) -> dict[str, pa.Array | list[bytes]]:
        differences = [
            (
                np.setxor1d(
                    np.frombuffer(packed, np.uint64),
                    np.frombuffer(consensus, np.uint64),
                    assume_unique=True,
                ).tobytes()
                if consensus
                else packed
            )
            for packed, consensus in zip(
                batch["shingles"].to_pylist(), batch["typical"].to_pylist()
            )
        ]
        return {**dict(zip(batch.column_names, batch.columns)), "shingles": differences}

    n_blocks = F.ceil(F.sum(F.col("n_shingles") + SET_WEIGHT) / TILE_WEIGHT)
    cluster_stats = members.groupBy("cluster").agg(
        n_blocks.alias("blocks"), (F.min("class") < F.max("class")).alias("mixed")
    )
    mixed_members = members.join(
        materialize_table(cluster_stats.filter("mixed"), folder), "cluster"
    )
    set_shingles = sets.select("set_id", "shingles")
    first_blocks = mixed_members.filter(
        (F.col("blocks") > 1) & (_block_id(F.col("blocks")) == 0)
    ).join(set_shingles, "set_id")
    consensus_sets = materialize_table(
        first_blocks.groupBy("cluster").applyInArrow(
            compute_consensus, "cluster bigint, typical binary"
        ),
        folder,
    )
    with_consensus = mixed_members.join(set_shingles, "set_id").join(
        consensus_sets, "cluster", "left"
    )
    schema = "cluster bigint, set_id bigint, class bigint, n_shingles bigint, shingles binary"
    diffs = map_text_batches(
        with_consensus, compute_differences, schema, text_col="shingles"
    )
    with_sizes = diffs.withColumn(
        "n_differences", (F.octet_length("shingles") / 8).cast("bigint")
    )
    return materialize_table(
        with_sizes.withColumn(
            "excess", scheme.excess(F.col("n_differences"), F.col("n_shingles"))
        ),
        folder,
    )


def _links_to_centres(members: DataFrame, folder: str) -> DataFrame:
    """Link each `class` to that of its cluster's most central set (`other`) where sizes alone prove similarity."""
    centres = members.groupBy("cluster").agg(
        F.min(F.struct("excess", "class")).alias("centre")
    )
    centre_links = (
        members.join(
            materialize_table(centres.filter(F.col("centre.excess") <= 0), folder),
            "cluster",
        )
        .filter(F.col("excess") + F.col("centre.excess") <= 0)
        .select("cluster", "class", F.col("centre.class").alias("other"))
    )
    return materialize_table(centre_links.distinct(), folder)


def _links_within_clusters(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, folder: str
) -> DataFrame:
    """Return links that connect all similar classes within each `cluster`.

    Sets are hash-partitioned into blocks, and tiles are distributed across tasks. The largest class by
    weight gets its own blocks, which are never compared with each other, so a large duplicate group
    takes linear time.
    """
    members = _diff_from_consensus(members, sets, scheme, folder)
    centre_links = _links_to_centres(members, folder)
    members = members.join(centre_links, ["cluster", "class"], "left").withColumn(
        "class", F.coalesce("other", "class")
    )
    class_weights = members.groupBy("cluster", "class").agg(
        F.sum(F.col("n_differences") + SET_WEIGHT).alias("weight")
    )
    cluster_stats = class_weights.groupBy("cluster").agg(
        F.max(F.struct("weight", "class"))["class"].alias("core"),
        F.ceil(F.max("weight") / TILE_WEIGHT).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / TILE_WEIGHT).alias("outer_blocks"),
    )
    in_core = F.col("class") == F.col("core")
    core_blocks = F.col("core_blocks")
    outer_blocks = F.col("outer_blocks")

    def find_links(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, scheme)

    # Repartition by set so that no single task has to replicate an entire cluster across its tiles.
    repartitioned = members.join(
        materialize_table(cluster_stats.filter(outer_blocks > 0), folder), "cluster"
    ).repartition("set_id")
    block = F.when(in_core, outer_blocks + _block_id(core_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    n_paired_blocks = outer_blocks + F.when(in_core, 0).otherwise(core_blocks)
    tile_links = _tiles(repartitioned, block, n_paired_blocks, "class").applyInArrow(
        find_links, "class bigint, other bigint"
    )
    return tile_links.union(centre_links.drop("cluster"))


def _assign_classes(sets: DataFrame, scheme: PartEnum, folder: str) -> DataFrame:
    """Assign each set to a near-duplicate class, returning its `digest`, `first_id` and `class`.

    Two similar sets share a candidate, or one is the other's candidate, so both join the cluster of
    that candidate's component. A false-positive candidate therefore adds one set to a second cluster
    rather than merging the two clusters.
    """
    candidates = _find_candidate_pairs(sets, scheme, folder)
    top_candidates = candidates.groupBy("set_id").agg(
        F.min(F.struct(-F.col("strength"), "other"))["other"].alias("other")
    )
    verified_components = connected_components(
        _verify_pairs(top_candidates, sets, scheme), folder
    )
    initial_classes = materialize_table(
        relabel(
            sets.drop("shingles").withColumn("class", F.col("set_id")),
            "class",
            verified_components,
        ),
        folder,
    )

    clustered_pairs = relabel(
        candidates.withColumn("cluster", F.col("other")),
        "cluster",
        connected_components(top_candidates, folder),
    )
    clusters = clustered_pairs.select(
        "cluster", F.explode(F.array("set_id", "other")).alias("set_id")
    ).distinct()
    members = materialize_table(
        clusters.join(
            initial_classes.select("set_id", "class", "n_shingles"), "set_id"
        ),
        folder,
    )
    links = _links_within_clusters(members, sets, scheme, folder)
    merged_classes = relabel(
        initial_classes, "class", connected_components(links, folder)
    )
    return materialize_table(
        merged_classes.select("digest", "first_id", "class"), folder
    )


def _count_tile_matches(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """For each set in a tile, count the rows represented by the other sets in the tile that are similar to it."""
    sides = _split_tile(tile)
    left_copies, right_copies = (side["copies"].to_numpy() for side in sides)
    left_matches = np.zeros_like(left_copies)
    right_matches = np.zeros_like(right_copies)
    for batch_slice, is_similar in _compare_sides(sides, scheme):
        left_matches[batch_slice] = is_similar @ right_copies
        right_matches += left_copies[batch_slice] @ is_similar
    is_diagonal = tile["left"][0] == tile["right"][0]
    counts = (
        [left_matches - left_copies] if is_diagonal else [left_matches, right_matches]
    )
    return pa.concat_tables(
        pa.table({"digest": side["digest"], "n_links": n})
        for side, n in zip(sides, counts)
    )


def _link_counts(
    classes: DataFrame, sets: DataFrame, scheme: PartEnum, folder: str
) -> DataFrame:
    """Return each set's `digest` and per-row `n_links`. Identical sets are counted without being compared."""

    def count_matches(tile: pa.Table) -> pa.Table:
        return _count_tile_matches(tile, scheme)

    members = sets.join(
        classes.select("digest", F.col("class").alias("cluster")), "digest"
    )
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + SET_WEIGHT) / TILE_WEIGHT)
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("n_sets"), n_blocks.alias("blocks")
    )
    sets_to_compare = members.join(
        materialize_table(cluster_stats.filter(F.col("n_sets") > 1), folder), "cluster"
    )
    tiles = _tiles(
        sets_to_compare, _block_id(F.col("blocks")), F.col("blocks"), "digest", "copies"
    )
    near_counts = tiles.applyInArrow(count_matches, "digest binary, n_links bigint")
    exact_counts = sets.select("digest", F.col("copies") - 1)
    return materialize_table(
        near_counts.union(exact_counts)
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links")),
        folder,
    )


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's set holds the distinct shingles of `shingle_words` words in its full text, with ASCII
    letters lowercased. A shorter text forms a single shingle. Shingles are compared by 64-bit hash.
    Two documents are linked if their Jaccard similarity is greater than or equal to `threshold`.

    A text that is null or has no words has no links. A row with a null id has no links and no
    component. Rows that share an id are each evaluated on their own text. Other columns are
    dropped.

    `count_links` adds `n_links`, the exact number of other rows linked to each row. Memory stays
    bounded, but run time and shuffle size become quadratic in the number of distinct texts per class.
    """
    if shingle_words < 1 or not 0.001 <= threshold <= 1:
        raise ConfigurationError(
            "Shingles need at least one word, and the threshold must lie between 0.001 and 1."
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        # Distinguishes texts that share an id. The shift leaves room for the guest bit in `holder`.
        F.shiftrightunsigned(F.xxhash64(text_col), 2).alias("version"),
        F.col(text_col).alias("text"),
    )
    with working_folder(documents.sparkSession) as folder:
        prefiltered = _prefilter_documents(texts, shingle_words, scheme, folder)
        distinct_sets = (
            prefiltered.dropna(subset="digest")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("shingles").alias("shingles"),
            )
        )
        sets = materialize_table(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), folder
        )
        classes = _assign_classes(sets, scheme, folder)
        component_ids = materialize_table(
            classes.groupBy("class").agg(F.min("first_id").alias("component_id")),
            folder,
        )
        set_components = classes.join(component_ids, "class").select(
            "digest", "component_id"
        )
        if count_links:
            set_components = set_components.join(
                _link_counts(classes, sets, scheme, folder), "digest"
            )
        doc_components = prefiltered.join(
            materialize_table(set_components, folder), "digest"
        )
        singletons = prefiltered.filter(F.isnull("digest")).withColumns(
            {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
        )
        columns = ["doc_id", "n_shingles", *set_components.drop("digest").columns]
        return materialize_table(
            doc_components.select(*columns).union(singletons.select(*columns))
        )


def deduplicate_by_class(
    documents: DataFrame,
    classes: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the documents with the smallest id in their class, plus any with a null id.

    Rows that share an id are kept or dropped together. If they also share their text, only the row
    whose JSON representation sorts first is kept. Only rows with repeated ids are grouped by text.
    """
    is_duplicate = F.max(F.col("doc_id") != F.col("component_id")).alias("is_copy")
    id_stats = classes.groupBy("doc_id").agg(is_duplicate, F.count("*").alias("n_rows"))
    flagged = materialize_table(
        id_stats.filter(F.col("is_copy") | (F.col("n_rows") > 1))
    )
    join_key = temp_column_name()
    flagged_ids, repeated_ids = (
        df.select("doc_id").toDF(join_key)
        for df in (flagged, flagged.filter(~F.col("is_copy")))
    )
    join_condition = F.col(id_col) == F.col(join_key)
    deduplicated = (
        documents.join(repeated_ids, join_condition, "left_semi")
        .select(F.struct(id_col, text_col).alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return documents.join(
        flagged_ids.hint("shuffle_hash"), join_condition, "left_anti"
    ).union(deduplicated)
