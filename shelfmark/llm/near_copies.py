"""Cluster near-duplicate documents into connected components by the similarity of their word shingle sets.

1. Documents with identical shingle sets are grouped first, and only one representative is processed further.
2. LSH banding of SetSketch registers puts similar documents in the same buckets. Most documents share no bucket.
3. Each remaining document is compared with one candidate, the most central member of its buckets. This connects
   a cluster of any size with one comparison per member.
4. For buckets that still span components, ``prefix_filter`` finds cross-component pairs that could meet the
   threshold. Each pass widens the search, and linked components are merged in between. Bucket size is not capped.

Each comparison starts with a maximum likelihood estimate of the similarity from the two sketches. Pairs that may
meet the threshold are then verified on their full shingle sets, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    xxhash64,
)

from shelfmark.llm import prefix_filter, setsketch
from shelfmark.llm.arrays import chunk_by_size, splitmix64_mix, values
from shelfmark.llm.documents import (
    join_doc_results,
    distinct_documents,
    document_key,
    select_unique_docs,
    text_bytes,
    with_udf_fields,
)
from shelfmark.operators.frames import materialize, settled, union_by_name
from shelfmark.operators.graphs import connected_components, build_edges_by_key
from shelfmark.operators.joins import HotKeyDetector, lookup_join

SHINGLE_WORDS, THRESHOLD = 5, 0.8

# False negative probabilities of LSH banding and of the sketch estimate, for a pair exactly at the threshold.
BAND_MISS_CHANCE = 1e-6
ESTIMATE_MISS_CHANCE = 1e-9

SHINGLES_PER_CHUNK = 2**18
LINKS_PER_TASK = 500_000

# Candidates paired with each set per shingle in the first cross-component pass, and the growth factor per pass.
FIRST_REACH, REACH_GROWTH = 64, 32


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct word shingles.

    A text with fewer than ``words`` words has one shingle, and an empty text has none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    count = max(len(hashes) - words + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(words, len(hashes))):
        shingles = splitmix64_mix(shingles) + hashes[offset : offset + count]
    shingles = np.sort(shingles)
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


def _compute_sketches(docs: DataFrame, words: int) -> DataFrame:
    """Return each row's ``doc``, ``node`` id, and shingle set ``size``, 128-bit ``digest`` and sketch ``registers``."""

    def sketch_text(text: bytes) -> tuple[int, bytes, bytes]:
        shingles = shingle_set(text, words)
        starts = range(0, max(len(shingles), 1), SHINGLES_PER_CHUNK)
        sketches = (
            setsketch.compute_sketch(shingles[start : start + SHINGLES_PER_CHUNK])
            for start in starts
        )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            reduce(setsketch.merge, sketches).tobytes(),
        )

    @arrow_udf("size long, digest binary, registers binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("size", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())]
        )
        return pa.array(map(sketch_text, values([texts])), result_type)

    texts = docs.select(document_key(), text_bytes().alias("text"))
    nodes = with_udf_fields(texts, sketch_udf, "text").withColumn(
        "node", monotonically_increasing_id()
    )
    return materialize(nodes.drop("text"))


@settled
def _assign_lsh_buckets(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``node``, ``bucket``) rows for buckets with multiple members, with the bucket size in ``count``."""
    band_width = setsketch.registers_per_band(float(threshold), BAND_MISS_CHANCE)
    band_bytes = band_width * setsketch.REGISTER_TYPE.itemsize
    band = col("band")
    bucket = xxhash64(
        band, col("registers").substr(band * band_bytes + 1, lit(band_bytes))
    )
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(setsketch.REGISTERS // band_width - 1)))
    )
    members = materialize(bands.select("node", bucket.alias("bucket")))
    shared_buckets = materialize(
        members.groupBy("bucket").count().where(col("count") > 1)
    )
    return lookup_join(members, shared_buckets, "bucket", spread_by="node")


@settled
def _find_candidates(
    docs: DataFrame, sketches: DataFrame, members: DataFrame, words: int
) -> DataFrame:
    """Return the nodes that share a bucket, with their ``shingles`` and ``centrality`` (sum of their bucket sizes)."""

    @arrow_udf("array<long>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingle_sets = (
            shingle_set(text, words).view(np.int64) for text in values(batches)
        )
        return (
            pa.array(chunk, pa.list_(pa.int64()))
            for chunk in chunk_by_size(shingle_sets, SHINGLES_PER_CHUNK)
        )

    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = sketches.join(centrality, "node").join(distinct_documents(docs), "doc")
    return candidates.select(
        "node",
        "centrality",
        "size",
        "registers",
        shingles_udf("text").alias("shingles"),
    )


@settled
def _confirmed(
    pairs: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``node``, ``other``) pairs that meet the threshold, prefiltered by sketch and verified on full sets."""

    @arrow_udf("boolean")
    def prefilter_udf(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        registers = (
            np.frombuffer(b"".join(side.to_pylist()), setsketch.REGISTER_TYPE)
            for side in (left, right)
        )
        matrices = (side.reshape(-1, setsketch.REGISTERS) for side in registers)
        likelihood = setsketch.JointLikelihood(
            *matrices, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        return pa.array(likelihood.may_reach(float(threshold), ESTIMATE_MISS_CHANCE))

    def enrich_pairs(df: DataFrame, column: str) -> DataFrame:
        lookup = candidates.select("node", "size", column)
        df = lookup_join(
            df.select("node", "other"), lookup, "node", spread_by="other", hot=hot_keys
        )
        return lookup_join(
            df,
            lookup.toDF("other", "other_size", f"other_{column}"),
            "other",
            spread_by="node",
            hot=hot_keys,
        )

    hot_keys = HotKeyDetector(pairs, "node", "other")
    likely_pairs = enrich_pairs(pairs, "registers").where(
        prefilter_udf("registers", "other_registers", "size", "other_size")
    )
    overlap = size(array_intersect("shingles", "other_shingles"))
    is_similar = prefix_filter.meets_similarity_threshold(
        overlap, col("size"), col("other_size"), threshold
    )
    return (
        enrich_pairs(likely_pairs, "shingles").where(is_similar).select("node", "other")
    )


@settled
def _pair_with_bucket_centres(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each node with at most one other: the node that is most often the most central member of its buckets."""
    scored_members = members.join(candidates.select("node", "centrality"), "node")
    centres = scored_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    node_centres = lookup_join(members, centres, "bucket", spread_by="node").where(
        col("node") != col("centre.node")
    )
    best_centre = F.max(struct("count", "centre"))["centre"]["node"]
    return (
        node_centres.groupBy("node", "centre")
        .count()
        .groupBy("node")
        .agg(best_centre.alias("other"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[parent_node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            smaller, larger = sorted(map(find_root, edge))
            parent[larger] = smaller
    if nodes := list(parent):
        yield pa.record_batch({"node": nodes, "other": list(map(find_root, nodes))})


@settled
def _find_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, first contracting edges within bounded-size partitions."""
    num_partitions = links.count() // LINKS_PER_TASK + 1
    star_edges = links.repartition(num_partitions).mapInArrow(
        _union_find, "node long, other long"
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else star_edges.toDF("node", "component")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Set each node's ``component``, defaulting to its own id if it is not in ``components``."""
    return (
        nodes.drop("component")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )


@settled
def _add_cross_component_edges(
    links: DataFrame, members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Extend ``links`` with enough edges to connect all similar members of buckets that span multiple components."""
    components = _find_components(links)
    max_neighbours = FIRST_REACH
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = (
        _with_component(members, components)
        .groupBy("bucket")
        .agg(spans_components)
        .where("mixed")
    )
    unresolved_members = lookup_join(
        members, mixed_buckets, "bucket", "left_semi", spread_by="node"
    )
    shingle_sets = candidates.join(unresolved_members, "node", "left_semi").select(
        "node", "size", "shingles"
    )
    entries = prefix_filter.prefixes(shingle_sets, threshold)
    while True:
        entries = prefix_filter.contested(
            _with_component(entries, components), threshold
        )
        links = union_by_name(
            [
                links,
                _confirmed(
                    prefix_filter.pairs(entries, max_neighbours, threshold),
                    candidates,
                    threshold,
                ),
            ]
        )
        entries = prefix_filter.filter_pending_entries(entries, max_neighbours)
        if entries.isEmpty():
            return links
        components = _find_components(links)
        max_neighbours = max_neighbours * REACH_GROWTH


@settled
def _groups(docs: DataFrame, threshold: float, words: int) -> DataFrame:
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle has at least one word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sketches = _compute_sketches(docs, words)
    non_empty = sketches.where(col("size") > 0)
    duplicate_edges = materialize(
        build_edges_by_key(non_empty.select("node", col("digest").alias("key")))
    )
    members = _assign_lsh_buckets(
        non_empty.join(duplicate_edges, "node", "left_anti"), exact_threshold
    )
    candidates = _find_candidates(docs, sketches, members, words)
    initial_edges = _confirmed(
        _pair_with_bucket_centres(members, candidates), candidates, exact_threshold
    )
    components = _find_components(
        union_by_name(
            [
                duplicate_edges,
                _add_cross_component_edges(
                    initial_edges, members, candidates, exact_threshold
                ),
            ]
        )
    )

    canonical_docs = (
        components.join(sketches, "node")
        .groupBy("component")
        .agg(F.min("doc").alias("keeper"))
    )
    canonical_doc = coalesce("keeper", "doc")
    return (
        sketches.join(
            lookup_join(components, canonical_docs, "component", spread_by="node"),
            "node",
            "left",
        )
        .select(
            "doc",
            col("size").alias("n_shingles"),
            canonical_doc["id"].alias("component_id"),
            (col("doc") == canonical_doc).alias("kept"),
        )
        .distinct()
    )


def mark_near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (true for that canonical document).

    Words are split on ASCII whitespace and compared ignoring ASCII case. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. The false negative rate is below one in a million
    for pairs exactly at the threshold, and far lower for more similar pairs.

    A text with fewer than ``words`` words has one shingle. Null, empty and blank texts have none and never
    match. Texts are never truncated. Duplicate rows get the same result.
    """
    return join_doc_results(docs, _groups(docs, threshold, words))


def drop_near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return one row per near-duplicate cluster: the canonical document selected by ``mark_near_copies``."""
    return select_unique_docs(docs, _groups(docs, threshold, words).where("kept"))
