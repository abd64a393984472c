"""An exact self-join of texts by the Jaccard similarity of their word shingles.

Implements a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Identical texts are deduplicated into one node. Shingles are ordered by frequency, rarest first.
2. Two sets can be similar only if their prefixes in that order share a shingle. Shingles unique
   to one text come first in its prefix, and only their count matters.
3. Nodes with the same size and prefix form a group, and only groups enter the prefix index.
   Near-duplicates that differ only in their unique shingles produce few groups.
4. Group pairs are filtered by prefix, size and the position of the shared shingle. The remaining
   pairs are expanded into their members, which are verified against their actual words.

The last step runs in the tiles of ``linking``, so pairs are never materialized as rows and groups
can be of any size. Hashes are used only to generate candidates: a collision can cost time, but
cannot cause a false positive or a false negative.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tillcast.llm.arrays import (
    make_byte_mask,
    content_hashes,
    factorize,
    run_starts,
    scramble,
    split_words,
    expand_run_lengths,
)
from tillcast.llm.components import relabel
from tillcast.llm.documents import skew_join, doc_id_as_long, valid_utf8_text
from tillcast.llm.link_counts import linked_rows
from tillcast.llm.linking import (
    Tile,
    verified_connected_components,
    candidate_neighbourhoods,
)
from tillcast.llm.overlaps import WeightedSets, weighted_overlaps
from tillcast.llm.shared_shingles import ROW_MASK, WHOLE_TEXT, shared_postings
from tillcast.sources.scratch import staged

_WORD_BYTES = make_byte_mask(rb"[^ \t-\r]")


@dataclass(frozen=True)
class JaccardConfig:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be a Fraction above 0 and at most 1")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return call_function(
            "div", size * numerator + denominator - 1, lit(denominator)
        )

    def room(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size``, given ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            call_function("div", overlap * (denominator + numerator), lit(numerator))
            - size
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[WeightedSets, np.ndarray]:
        """Return each text's set of integer shingle ids, and the hash for each id."""
        words, counts = split_words(pc.ascii_lower(texts), _WORD_BYTES)
        encoded, (rows, positions) = words.dictionary_encode(), expand_run_lengths(
            counts
        )
        # Zero-pad each text, so that one with too few words still yields a single shingle.
        slots = np.arange(len(rows)) + rows * self.shingle_words
        padded = np.zeros(len(rows) + len(texts) * self.shingle_words, np.int64)
        padded[slots] = encoded.indices.to_numpy() + 1
        word_hashes = np.append(np.uint64(0), content_hashes(encoded.dictionary))

        is_shingle_start = positions <= np.maximum(counts - self.shingle_words, 0)[rows]
        rows = rows[is_shingle_start]
        slots = slots[is_shingle_start]
        shingle_ids, width = padded, 1
        while width < self.shingle_words:
            step = min(width, self.shingle_words - width)
            shingle_ids = factorize(shingle_ids << 32 | np.roll(shingle_ids, -step))
            width = width + step
        combined = np.zeros(len(slots), np.uint64)
        hashes = np.zeros(len(padded) + 1, np.uint64)
        for offset in range(self.shingle_words):
            combined = (
                combined * 0x9E3779B97F4A7C15 + word_hashes[padded[slots + offset]]
            )
        hashes[shingle_ids[slots]] = scramble(combined)

        keys = np.sort(rows << 32 | shingle_ids[slots])
        keys = keys[run_starts(keys)]
        sets = WeightedSets(
            keys >> 32, keys & 0xFFFFFFFF, np.ones(len(keys)), len(texts)
        )
        return sets, hashes.view(np.int64)

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, hash and unit weight of each text's distinct shingles, sorted by hash."""
        sets, hashes = self.shingle_sets(texts)
        keys = np.sort(hashes[sets.feature] & ~ROW_MASK | sets.owner)
        return keys & ROW_MASK, keys & ~ROW_MASK, sets.weight

    def verify(self, tile: Tile, pairs: np.ndarray) -> np.ndarray:
        """Prefix-filter a tile's group pairs, then verify the remaining member pairs exactly."""
        groups = tile.nodes["group"].to_numpy()
        _, representatives, group_idx = np.unique(
            groups, return_index=True, return_inverse=True
        )
        prefixes = WeightedSets.of(tile.nodes["prefix"].take(representatives))
        left, left_inverse = np.unique(group_idx[tile.left], return_inverse=True)
        right, right_inverse = np.unique(group_idx[tile.right], return_inverse=True)
        group_pairs = weighted_overlaps(prefixes.take(left), prefixes.take(right)) > 0
        pairs = pairs & group_pairs[left_inverse[:, None], right_inverse]
        if not pairs.any():
            return pairs

        is_candidate = np.zeros(len(groups), bool)
        is_candidate[tile.left[pairs.any(axis=1)]] = is_candidate[
            tile.right[pairs.any(axis=0)]
        ] = True
        sets, _ = self.shingle_sets(
            pc.if_else(is_candidate, tile.nodes["text"], "").combine_chunks()
        )
        overlap = weighted_overlaps(sets.take(tile.left), sets.take(tile.right))
        union = np.add(*tile.across(sets.sizes())) - overlap
        numerator, denominator = self.threshold.as_integer_ratio()
        return pairs & (
            denominator * overlap.astype(np.int64) >= numerator * union.astype(np.int64)
        )


def _compute_prefixes(postings: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return ``node``, ``size`` and the shared shingles in its ``prefix``, for nodes with any.

    Nodes with too many unique shingles cannot match, so they are excluded from frequency counts.
    """
    is_total = col("shingle") == WHOLE_TEXT
    size = col("size")
    prefix_len = (F.size("shared") - rule.least_overlap(size) + 1).cast("int")
    nodes = postings.groupBy("node").agg(
        F.max(when(is_total, col("tf"))).cast("long").alias("size"),
        collect_list(when(~is_total, col("shingle"))).alias("shared"),
    )
    candidates = staged(nodes.filter((size > 0) & (prefix_len > 0)))
    node_shingles = candidates.select(
        "node", "size", explode("shared").alias("shingle")
    )
    frequencies = staged(
        node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        skew_join(node_shingles, frequencies, "shingle")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
        .filter(prefix_len > 0)
        .select("node", "size", F.slice("shared", 1, prefix_len).alias("prefix"))
    )


def _build_prefix_index(groups: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Build an inverted index of groups by prefix shingle. Later positions allow less overlap."""
    size, prefix_len = col("size"), F.size("prefix")
    entries = groups.select(
        col("group").alias("node"),
        "size",
        "members",
        (rule.least_overlap(size) + prefix_len - 1).alias("shared"),
        posexplode("prefix").alias("place", "bucket"),
    )
    max_match_size = rule.room(size, col("shared") - col("place"))
    return entries.withColumns(
        {"room": max_match_size, "oddness": 1 - col("shared") / size}
    )


def _generate_candidates(
    texts: DataFrame, postings: DataFrame, rule: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all candidate neighbourhoods and the contents needed to verify them."""
    prefixes = staged(_compute_prefixes(postings, rule))
    group_id = F.min("node").alias("group")
    member_count = count("*").alias("members")
    groups = staged(prefixes.groupBy("size", "prefix").agg(group_id, member_count))
    contents = staged(
        skew_join(prefixes, groups, "size", "prefix")
        .join(texts.select("node", "text"), "node")
        .select("node", "group", "prefix", "text", col("size").alias("features"))
    )
    neighbourhoods = staged(
        candidate_neighbourhoods(_build_prefix_index(groups, rule)).withColumnRenamed(
            "node", "group"
        )
    )
    members = skew_join(contents.select("node", "group"), neighbourhoods, "group").drop(
        "group"
    )
    return members, contents


def jaccard_components(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig(), *, count_links: bool = False
) -> DataFrame:
    """Assign each row to its connected component in the Jaccard similarity graph.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with too few words forms
    a single shingle. Pairs exactly at the threshold match, as do duplicate texts and rows. A null
    or blank text has no shingles and matches nothing, not even another null or blank text.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component, null
    only if all its ids are null) and ``component_size`` in rows. ``count_links`` adds ``n_links``,
    the number of other rows each row matches directly. This distinguishes dense clusters from
    sparse chains, but requires comparing all candidate pairs among a component's distinct texts.
    """
    digest = unhex(sha2(valid_utf8_text(), 256)).alias("digest")
    texts = staged(
        docs.select(digest, valid_utf8_text(), doc_id_as_long())
        .groupBy("digest")
        .agg(first("text").alias("text"), F.min("doc_id").alias("first_id"), count("*"))
        .toDF("digest", "text", "first_id", "rows")
        .withColumns(
            {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
        )
    )
    (text_bytes,) = texts.agg(zeroifnull(F.sum("bytes"))).first()
    postings = staged(shared_postings(texts, rule.postings, text_bytes))
    sizes = postings.filter(col("shingle") == WHOLE_TEXT)
    members, contents = _generate_candidates(texts, postings, rule)
    labels = verified_connected_components(members, contents, rule.verify)
    link_count_cols = []
    if count_links:
        linked_nodes = labels.join(texts.select("node", "rows"), "node")
        texts = texts.join(
            linked_rows(members, linked_nodes, contents, rule.verify), "node", "left"
        )
        link_count_cols = [
            (zeroifnull("linked_rows") + col("rows") - 1).alias("n_links")
        ]
    nodes = texts.join(sizes, "node").select(
        *("digest", "first_id", "rows", *link_count_cols),
        col("tf").cast("long").alias("n_shingles"),
        col("node").alias("component"),
    )
    nodes = staged(relabel(staged(nodes), labels, "component"))
    component_stats = nodes.groupBy("component").agg(
        F.min("first_id").alias("smallest_id"), F.sum("rows").alias("all_rows")
    )
    enriched = skew_join(nodes, component_stats, "component")
    is_empty = col("n_shingles") == 0
    n_links = when(is_empty, 0).otherwise(col("n_links")).alias("n_links")
    return skew_join(
        staged(docs.select(doc_id_as_long(), digest)), enriched, "digest"
    ).select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("smallest_id"))
        .alias("component_id"),
        when(is_empty, 1).otherwise(col("all_rows")).alias("component_size"),
        *([n_links] if count_links else []),
    )
