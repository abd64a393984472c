"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

1. Identical texts are deduplicated into one node, and each node is converted to a TF-IDF vector.
2. Consistent weighted sampling produces a signature per vector, which is split into LSH bands.
   Nodes with the same band hash share a bucket.
3. Candidate pairs in a bucket are verified by exact weighted Jaccard similarity, unless their
   weights alone rule out a match or they are already in the same cluster.

IDF lets texts match despite different boilerplate, but it also down-weights the content shared by a
large cluster of near duplicates. Every node is therefore also processed with TF-only weights, and
two texts are near duplicates if they match under either weighting.

Verification runs in the tiles of ``linking``, which receive each vector once and compare all their
pairs with matrix operations. The result equals an all-pairs comparison within every bucket, without
materialising pairs as rows, capping bucket sizes or collecting a bucket in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillcast.llm.components import connected_components, relabel
from tillcast.llm.documents import (
    document_key,
    skew_join,
    select_unique_documents,
    valid_utf8_text,
)
from tillcast.llm.linking import (
    Tile,
    verified_connected_components,
    candidate_neighbourhoods,
)
from tillcast.llm.overlaps import WeightedSets, weighted_overlaps
from tillcast.llm.shingle_vectors import shingle_vectors
from tillcast.llm.weighted_minhash import WeightedSampler
from tillcast.sources.scratch import staged


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    The default banding detects a pair exactly at the threshold with a probability of 0.99995.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    seed: int = 0

    @property
    def lowest(self) -> float:
        """The threshold minus a floating-point tolerance, so that a pair exactly at it matches."""
        return self.threshold - 1e-9

    def verify(self, tile: Tile, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the tile's candidate pairs that share a band and meet the threshold."""
        bands = WeightedSets.of(tile.nodes["bands"])
        pairs = pairs & (
            weighted_overlaps(bands.take(tile.left), bands.take(tile.right)) > 0
        )
        if not pairs.any():
            return pairs
        vectors = WeightedSets.of(*tile.nodes["vector"].flatten())
        intersection = weighted_overlaps(
            vectors.take(tile.left), vectors.take(tile.right)
        )
        union = np.add(*tile.across(vectors.sizes())) - intersection
        return pairs & (intersection >= self.lowest * union)


def _with_bands(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    def add_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(config.bands * config.rows, config.seed)
        for batch in batches:
            bands = [
                sampler.bands(
                    *(field.values.to_numpy() for field in vector), config.rows
                )
                for vector in zip(*batch["vector"].flatten())
            ]
            yield batch.append_column("bands", pa.array(bands, pa.list_(pa.int64())))

    return vectors.mapInArrow(
        add_band_hashes, f"{vectors.schema.toDDL()}, bands array<long>"
    )


def _candidates(banded: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``candidate_neighbourhoods`` for the vectors of one weighting scheme.

    Private weight never overlaps, so a node's shared weight bounds the size of any matching node.
    """
    size = col("shared") + col("private")
    entries = banded.withColumn("bucket", explode("bands")).select(
        "bucket",
        "node",
        size.alias("size"),
        (col("shared") * (1 + 1 / config.lowest) - size).alias("room"),
        lit(1).alias("members"),
        (col("private") / size).alias("oddness"),
    )
    return candidate_neighbourhoods(entries)


def _unresolved_neighbourhoods(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the staged neighbourhoods that span more than one component of ``labels``."""
    labelled = skew_join(members, labels, "node", how="left")
    component = coalesce("component", "node")
    pivots = labelled.groupBy("pivot").agg(
        (F.min(component) != F.max(component)).alias("is_open")
    )
    return skew_join(
        members, pivots.filter("is_open").select("pivot"), "pivot", how="left_semi"
    )


def _component_labels(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node`` and ``component`` for texts with a near duplicate under either weighting.

    The TF-only pass runs first. It connects the large clusters, so their neighbourhoods can be
    pruned before the TF-IDF pass builds its tiles.
    """
    banded = _with_bands(vectors, config).withColumn(
        "features", F.size("vector.features")
    )
    banded = staged(banded)
    tf_nodes = banded.filter(~col("with_idf"))
    tfidf_nodes = banded.filter("with_idf")

    def find_components(members: DataFrame, nodes: DataFrame) -> DataFrame:
        payloads = nodes.select("node", "features", "vector", "bands")
        return verified_connected_components(members, payloads, config.verify)

    labels = find_components(_candidates(tf_nodes, config), tf_nodes)
    members = staged(
        _unresolved_neighbourhoods(staged(_candidates(tfidf_nodes, config)), labels)
    )
    if members.isEmpty():
        return labels
    edges = labels.unionByName(find_components(members, tfidf_nodes))
    return connected_components(edges.select("node", "component").toDF("a", "b"))


def _text_digest() -> Column:
    return unhex(sha2(valid_utf8_text(), 256)).alias("digest")


def _build_clusters(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the digest-to-component mapping, and each component's canonical document and size."""
    precedence = struct(
        -length(valid_utf8_text()), col("doc_id").isNull(), document_key()
    )
    texts = staged(
        docs.select(_text_digest(), valid_utf8_text(), precedence.alias("best"))
        .groupBy("digest")
        .agg(
            first("text").alias("text"),
            F.min("best").alias("best"),
            count("*").alias("rows"),
        )
        .withColumn("node", monotonically_increasing_id())
        .withColumns({"size": octet_length("text"), "fingerprint": xxhash64("digest")})
    )
    vectors = staged(shingle_vectors(texts, config.shingle_words, config.lowest))
    nodes = texts.select("digest", "best", "rows", col("node").alias("component"))
    nodes = staged(relabel(nodes, _component_labels(vectors, config), "component"))

    canonical = F.min("best")["document"].alias("document")
    size = F.sum("rows").alias("class_size")
    return nodes.select("digest", "component"), staged(
        nodes.groupBy("component").agg(canonical, size)
    )


def near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a cluster: a connected component of the text similarity graph.

    Shingles are built from lower-cased words without punctuation; a text with too few words forms
    one shingle. Identical texts, including null and empty ones, count once in the document
    frequencies and always share a cluster. A text without words matches only identical texts. The
    cluster id is the id of its canonical document: the one with the most code points, with ties
    broken by smallest id, nulls last.

    Returns ``doc_id``, ``class_id``, ``class_size`` (row count) and ``kept``, which is true for the
    canonical document and any duplicate rows of it.
    """
    nodes, clusters = _build_clusters(docs, config)
    assignments = skew_join(
        nodes, clusters.withColumnRenamed("document", "best"), "component"
    )
    doc_digests = staged(docs.select(document_key(), _text_digest()))
    return skew_join(doc_digests, assignments, "digest").select(
        "document.doc_id",
        col("best.doc_id").alias("class_id"),
        "class_size",
        (col("document") == col("best")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the canonical document, per cluster of ``near_duplicate_clusters``."""
    return select_unique_documents(docs, _build_clusters(docs, config)[1])
