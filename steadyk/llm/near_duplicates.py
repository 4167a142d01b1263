"""Near-duplicate clustering with circulant MinHash, LSH banding and exact verification.

Bucket sizes are not capped, and the pairs within a bucket are never fully enumerated.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of an LSH bucket is verified against one pivot. This connects a cluster of near
   duplicates of any size with a linear number of comparisons.
3. A bucket that still spans several components, typically because its members share a passage, may
   contain more links. Its members are indexed by their rarest shingles, since two similar sets must
   share one of these (prefix filtering; Xiao et al., 2008). Documents that have only the passage in
   common are pruned from the index. The rest are verified against a pivot again.
4. Among documents that share the same shingles with other components, the smallest is the most
   similar to any candidate and becomes the group's leader. The remaining index entries are verified
   against the leaders that pass the size filter and the bitmap filter (Sandes et al., 2020).
5. Hot shingles with many leaders, as in templated pages, are excluded from that join to keep it
   linear. The documents they connect are compared in tiles, once per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_keys, to_vectors
from steadyk.llm.components import connected_components
from steadyk.llm.minhash import CirculantMinHash, JaccardSimilarity, shingle_sets
from steadyk.llm.similarity_tiles import find_links_within_families
from steadyk.llm.texts import (
    SLICE_BYTES,
    byte_lengths,
    hash_strings,
    map_slices,
    to_list_array,
    slice_batch,
)
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    filter_by_keys,
)
from steadyk.sources.workspace import write_temp_table

_BITMAP_WORDS = 16

# Above this many leaders per shingle, tiled comparison is cheaper than joining with every leader.
_MAX_LEADERS = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and that document is kept.
    Every link is verified on the full shingle sets. LSH banding is the only source of false
    negatives: with the defaults, it misses about one in four million pairs right at the threshold.

    Texts that are null or have no words are never linked and are kept. The same applies to rows with
    a null id, which get a null component. Long texts are not truncated. Duplicate rows produce
    duplicate results, and empty input produces an empty result.
    """
    sketches = write_temp_table(
        _compute_sketches(docs, similarity, minhash), "sketches"
    )
    representatives = write_temp_table(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")),
        "originals",
    )
    members = write_temp_table(_find_colliding_buckets(representatives), "buckets")
    texts = filter_by_keys(docs.select("doc_id", "text"), members, ["doc_id"])
    texts = write_temp_table(texts, "candidates")

    pivot_pairs = members.filter("doc_id != pivot").selectExpr(
        "doc_id AS a", "pivot AS b"
    )
    components = connected_components(_verify_pairs(pivot_pairs, texts, similarity))

    unresolved = _filter_multi_component_buckets(
        _assign_components(members.filter("size > 2"), components)
    )
    texts = _assign_components(
        filter_by_keys(texts, unresolved, ["doc_id"]), components
    )
    index = write_temp_table(_index_rare_shingles(texts, similarity), "rare-shingles")
    for find_links in (_find_links_to_smallest, _find_remaining_links):
        index = write_temp_table(
            _prune_index(_assign_components(index, components)), "rare-shingles"
        )
        if index.isEmpty():
            break
        links = find_links(index, texts, similarity)
        if not links.isEmpty():
            components = connected_components(components.unionByName(links))

    clusters = _assign_components(representatives, components).select(
        "set_key", "component"
    )
    return skew_aware_join(
        sketches.drop("buckets"), clusters, ["set_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(doc_id IS NOT NULL, coalesce(component, doc_id), NULL) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    If several rows share an id, the one whose text sorts first is kept.
    """
    duplicate_ids = write_temp_table(
        find_near_duplicates(docs, similarity, minhash)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1"),
        "duplicates",
    )
    rows = docs.select("doc_id", F.struct("*").alias("whole"))
    unique_rows = broadcast_join_if_small(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    deduplicated = filter_by_keys(
        rows, duplicate_ids.filter("kept"), ["doc_id"]
    ).groupBy("doc_id")
    deduplicated = deduplicated.agg(
        F.min_by("whole", F.struct("whole.text")).alias("whole")
    )
    return unique_rows.unionByName(deduplicated).select("whole.*")


def _compute_sketches(
    docs: DataFrame, similarity: JaccardSimilarity, minhash: CirculantMinHash
) -> DataFrame:
    permutations = docs.sparkSession.sparkContext.broadcast(minhash.permutations())

    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.width)
        buckets = minhash.band_keys(minhash.signatures(sets, permutations.value))
        return [
            [*map(len, sets)],
            [*map(xxhash.xxh3_128_digest, sets)],
            to_vectors(buckets),
        ]

    schema = "n_shingles long, set_key binary, buckets array<long>"
    return map_slices(docs, sketch_batch, schema, ["doc_id"])


def _find_colliding_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple sets, with the bucket's ``size`` and ``pivot``.

    All bands choose pivots by the same hash, so most pairs recur and are verified only once.
    """
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min_by("doc_id", F.xxhash64("doc_id")).alias("pivot"),
    )
    return skew_aware_join(members, buckets.filter("size > 1"), ["bucket"])


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Set each ``doc_id``'s ``component`` based on the links found so far."""
    roots = components.selectExpr("a AS doc_id", "b AS root")
    joined = broadcast_join_if_small(df, roots, ["doc_id"], "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    buckets = members.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS spans")
    )
    return skew_aware_join(members, buckets.filter("spans"), ["bucket"], "left_semi")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the ``a``, ``b`` pairs whose full shingle sets meet the threshold. ``b`` may be skewed."""

    def slice_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"])
        return slice_batch(batch, sizes, SLICE_BYTES)

    def compare_batch(batch: pa.RecordBatch) -> list:
        encoded = pa.concat_arrays(
            [batch["text_a"], batch["text_b"]]
        ).dictionary_encode()
        sets = shingle_sets(encoded.dictionary, similarity.width)
        is_linked = []
        for a, b in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
            intersection_size = len(
                np.intersect1d(sets[a], sets[b], assume_unique=True)
            )
            is_linked.append(
                similarity.holds(intersection_size, len(sets[a]) + len(sets[b]))
            )
        return [is_linked]

    candidates = pairs.distinct()
    for side in "ab":
        candidates = skew_aware_join(
            candidates,
            texts.selectExpr(f"doc_id AS {side}", f"text AS text_{side}"),
            [side],
        )
    compared = map_slices(
        candidates,
        compare_batch,
        "linked boolean",
        ["a", "b"],
        ["text_a", "text_b"],
        slice_by_bytes,
    )
    return write_temp_table(compared.filter("linked").drop("linked"), "links")


def _index_rare_shingles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Index each document by every ``shingle`` that could be the rarest it shares with a match.

    Only shingles that occur in multiple components are considered. In ascending frequency order,
    ``rest`` counts a document's shingles from the current one onward. This is an upper bound on the
    intersection size, so a match has at most ``max_partner`` shingles. ``core`` summarizes all of a
    document's cross-component shingles: their count, their hash, and an XOR bitmap in which each
    shingle flips one bit.
    """

    def build_postings(batch: pa.RecordBatch) -> list:
        """Emit one posting list per distinct shingle in the slice, to limit skew from hot keys."""
        sets = shingle_sets(batch["text"], similarity.width)
        sizes = np.array([*map(len, sets)])
        shingles = np.concatenate(sets).view(np.int64)
        order = np.argsort(shingles)
        doc_indices = np.repeat(np.arange(len(sets)), sizes)[order]
        bounds = bounds_from_keys(len(order), [shingles[order]])
        components = batch["component"].to_numpy()[doc_indices]
        doc_metadata = pa.StructArray.from_arrays(
            [batch["doc_id"], sizes], ["doc_id", "size"]
        )
        slice_ids = np.full(
            len(bounds) - 1, hash_strings(batch["text"].fill_null("")).sum()
        )
        return [
            shingles[order[bounds[:-1]]],
            slice_ids.view(np.int64),
            to_list_array(doc_metadata.take(doc_indices), bounds),
            np.minimum.reduceat(components, bounds[:-1]),
            np.maximum.reduceat(components, bounds[:-1]),
        ]

    schema = """shingle long, slice long, holders array<struct<doc_id: long, size: long>>,
        lowest long, highest long"""
    postings = map_slices(
        texts, build_postings, schema, reads=["doc_id", "component", "text"]
    )
    postings = write_temp_table(postings, "shingle-lists")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.expr("sum(size(holders)) AS frequency"),
            F.expr("min(lowest) < max(highest) AS spans"),
        )
        .filter("spans")
    )
    frequency_window = Window.partitionBy("slice", "doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = f"pmod(shingle >> 6, {_BITMAP_WORDS})"
    bit_mask = "1L << int(shingle & 63)"
    bitmap_words = (
        F.expr(f"bit_xor(IF({word_index} = {i}, {bit_mask}, 0))")
        for i in range(_BITMAP_WORDS)
    )
    core = F.struct(
        F.count("*").over(doc_window).alias("size"),
        F.bit_xor("shingle").over(doc_window).alias("hash"),
        F.array(*(word.over(doc_window) for word in bitmap_words)).alias("bitmap"),
    )
    num, denom = similarity.threshold.as_integer_ratio()
    max_partner_expr = f"rest * {num + denom}L DIV {num} - size AS max_partner"
    return (
        skew_aware_join(postings, shared_shingles, ["shingle"])
        .repartition("slice")
        .select("slice", "shingle", "frequency", F.inline("holders"))
        .withColumns({"rest": F.row_number().over(frequency_window), "core": core})
        .filter(f"rest * {denom}L >= size * {num}")
        .selectExpr("shingle", "doc_id", "size", "core", max_partner_expr)
    )


def _prune_index(index: DataFrame) -> DataFrame:
    """Keep the entries that could still match a document from another component on their shingle.

    Also adds each shingle's ``smallest`` document and its largest component (``main``).
    """
    index = index.select(
        "shingle", "doc_id", "size", "core", "max_partner", "component"
    )
    component_stats = index.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.min(F.struct("size", "doc_id", "component")).alias("smallest"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("n_components"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("n", "component")).component.alias("main"),
    )
    cross_component = skew_aware_join(
        index, shingle_stats.filter("n_components > 1"), ["shingle"]
    )
    return cross_component.filter("smallest.size <= max_partner")


def _find_links_to_smallest(
    index: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify each entry against the smallest document indexed by the same shingle.

    Among documents that share a passage, the smallest is the most similar to all the others.
    """
    candidates = index.filter("component != smallest.component")
    return _verify_pairs(
        candidates.selectExpr("doc_id AS a", "smallest.doc_id AS b"), texts, similarity
    )


def _find_remaining_links(
    index: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find links by joining with leaders, falling back to tiled comparison for hot shingles."""
    core_counts = index.groupBy("shingle", "core.hash").agg(
        F.expr("count_if(component != main) AS n")
    )
    hot_shingles = core_counts.groupBy("shingle").agg(
        F.expr("least(count(*), sum(n)) AS n")
    )
    hot_shingles = write_temp_table(
        hot_shingles.filter(F.col("n") > _MAX_LEADERS).drop("n"), "crowded"
    )
    if hot_shingles.isEmpty():
        return _verify_pairs(
            _find_leader_candidates(index, similarity), texts, similarity
        )

    hot_index, cold_index = (
        skew_aware_join(index, hot_shingles, ["shingle"], how)
        for how in ("semi", "anti")
    )
    family_edges = connected_components(
        hot_index.selectExpr("doc_id AS a", "smallest.doc_id AS b").distinct()
    )
    members = _assign_components(
        hot_index.selectExpr("doc_id", "component AS known").distinct(), family_edges
    )
    members = write_temp_table(
        members.toDF("doc_id", "component", "family"), "families"
    )
    tiled_links = find_links_within_families(
        broadcast_join_if_small(texts.drop("component"), members, ["doc_id"]),
        similarity,
    )

    pairs = _find_leader_candidates(cold_index, similarity).distinct()
    for side in "ab":
        families = members.selectExpr(f"doc_id AS {side}", f"family AS family_{side}")
        pairs = skew_aware_join(pairs, families, [side], "left")
    remaining_pairs = pairs.filter("(family_a = family_b) IS NOT TRUE").select("a", "b")
    return tiled_links.unionByName(_verify_pairs(remaining_pairs, texts, similarity))


def _find_leader_candidates(
    index: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each document with leaders from other components that pass the size and bitmap filters.

    If two documents are linked, each is also linked to the other's leader, and the two leaders are
    linked. The main component, regardless of its size, is joined only with leaders outside it.
    """
    entry = F.struct("size", "doc_id", "core", "max_partner", "component")
    leaders = (
        index.groupBy("shingle", "main", "core.hash")
        .agg(F.min(entry).alias("leader"))
        .withColumn("in_main", F.explode(F.lit([False, True])))
        .filter("NOT in_main OR leader.component != main")
        .select("shingle", "in_main", "leader")
    )
    hamming_distance = " + ".join(
        f"bit_count(core.bitmap[{i}] ^ leader.core.bitmap[{i}])"
        for i in range(_BITMAP_WORDS)
    )
    max_intersection = f"(core.size + leader.core.size - ({hamming_distance})) DIV 2"
    num, denom = similarity.threshold.as_integer_ratio()
    members = index.selectExpr("*", "component = main AS in_main")
    return (
        skew_aware_join(members, leaders, ["shingle", "in_main"])
        .filter("component != leader.component")
        .filter("size <= leader.max_partner AND leader.size <= max_partner")
        .filter(f"{max_intersection} * {num + denom} >= {num} * (size + leader.size)")
        .selectExpr("doc_id AS a", "leader.doc_id AS b")
    )
