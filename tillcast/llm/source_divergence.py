"""Measure term divergence between the sources of each language and find their distinctive terms.

1. Each task pre-aggregates its documents into stripes. A stripe is keyed by language and term, and
   holds the term's document frequency and its count per source. The buffer is flushed when full.
2. The stripes are merged by key. Each (language, term, source) emits at most one entry per flush,
   so frequent terms and large sources don't cause skew.
3. The merged stripes are hash-partitioned into blocks of bounded size. Each block emits its partial
   divergences and its top terms, which avoids any join or self-join on the term.

All arithmetic is on integers, so the result doesn't depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.arrays import (
    make_byte_mask,
    factorize,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
    expand_run_lengths,
)
from tillcast.llm.documents import skew_join
from tillcast.sources.scratch import staged

# Proportions are integers scaled by 10^9. Scaling in steps avoids 64-bit overflow.
_SCALE_STEPS = (1000, 1000, 1000)

_TERM_BYTES = make_byte_mask(rb"[a-z\x80-\xff]")
_SLICE_BYTES = 4 << 20
# Number of proportions that a block expands into a dense matrix at a time.
_DENSE_CELLS = 1 << 18

_STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_PARTIAL_RESULT_SCHEMA = (
    "lang string, source string, part string, item string, value long"
)


@dataclass(frozen=True)
class AuditConfig:
    """Comparison settings and per-task memory bound for ``audit_sources``.

    A term is retained if it occurs in at least ``min_documents`` documents of its language.
    ``smoothing`` is added to every count, and ``top_terms`` terms are listed per source. A task
    holds about ``max_cells`` (term, source) counts at once; this doesn't affect the result.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    max_cells: int = 500_000


def scaled_proportions(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``1 + floor(10^9 * counts / totals)``, exact for totals of up to 9 * 10^15."""
    quotient = 0
    remainder = counts
    totals = np.maximum(totals, 1)
    for step in _SCALE_STEPS:
        digits, remainder = np.divmod(remainder * step, totals)
        quotient = quotient * step + digits
    return quotient + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _hash_aggregate(table: pa.Table, keys: list[str], **aggregates: str) -> pa.Table:
    """Group by ``keys`` and aggregate, preserving the input column names."""
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in aggregates.items()}
    )


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count documents and occurrences per language, term and source in a batch."""
    words, lengths = split_words(pc.ascii_lower(batch["text"]), _TERM_BYTES)
    terms = words.dictionary_encode()
    row_term_keys = (
        np.arange(len(batch)).repeat(lengths) << 32 | terms.indices.to_numpy()
    )
    row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
    rows = row_term_keys >> 32
    group_ids = factorize(factorize(batch["lang"]) << 32 | factorize(batch["source"]))
    first_rows = np.unique(group_ids, return_index=True)[1][group_ids]
    encoded_keys = {"row": first_rows[rows], "term": row_term_keys - (rows << 32)}
    metrics = {"documents": np.ones_like(counts), "counts": counts}
    cells = _hash_aggregate(
        pa.table(encoded_keys | metrics), ["row", "term"], documents="sum", counts="sum"
    )
    decoded_keys = {
        "lang": batch["lang"].take(cells["row"]),
        "term": terms.dictionary.take(cells["term"]).cast(batch["text"].type),
        "sources": batch["source"].take(cells["row"]),
    }
    return pa.table(decoded_keys | {name: cells[name] for name in metrics})


def _to_stripe_batches(cells: pa.Table) -> list[pa.RecordBatch]:
    stripes = _hash_aggregate(
        cells, ["lang", "term"], documents="sum", sources="list", counts="list"
    )
    return stripes.to_batches(10_000)


def term_stripes(texts: DataFrame, max_cells: int) -> DataFrame:
    """Return ``documents``, ``sources`` and per-source ``counts`` for each language and term."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            combined = pa.concat_tables([*buffer, _count_terms(batch)])
            buffer = [
                _hash_aggregate(
                    combined, ["lang", "term", "sources"], documents="sum", counts="sum"
                )
            ]
            if len(buffer[0]) >= max_cells:
                yield from _to_stripe_batches(buffer.pop())
        for cells in buffer:
            yield from _to_stripe_batches(cells)

    partial_stripes = texts.mapInArrow(pre_aggregate, _STRIPE_SCHEMA).repartition(
        "lang", "term"
    )
    entry = posexplode(arrays_zip("sources", "counts")).alias("place", "entry")
    first_entry_docs = when(col("place") == 0, col("documents"))
    entries = collect_list(struct("sources", "counts"))
    return (
        partial_stripes.select("lang", "term", "documents", entry)
        .groupBy("lang", "term", "entry.sources")
        .agg(
            F.sum(first_entry_docs).alias("documents"),
            F.sum("entry.counts").alias("counts"),
        )
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), entries.alias("entries"))
        .select("lang", "term", "documents", "entries.sources", "entries.counts")
    )


def _assign_blocks(
    stripes: DataFrame, lang_sources: DataFrame, max_cells: int
) -> DataFrame:
    """Assign each stripe to a ``block`` and add a header row of language totals to each block.

    The header has a null term. It lists every source, and its ``vocabulary`` is the number of
    retained terms.
    """
    cells = stripes.select("lang", inline(arrays_zip("sources", "counts")))
    totals = collect_list(struct("sources", "counts"))
    vocab_sizes = stripes.groupBy("lang").agg(count("*").alias("vocabulary"))
    n_blocks = greatest(ceil(F.sum("cells") / max_cells), lit(1))
    lang_stats = staged(
        cells.unionByName(
            lang_sources.toDF("lang", "sources"), allowMissingColumns=True
        )
        .groupBy("lang", "sources")
        .agg(
            zeroifnull(F.sum("counts")).alias("counts"), count("counts").alias("cells")
        )
        .groupBy("lang")
        .agg(totals.alias("totals"), n_blocks.alias("blocks"))
        .join(vocab_sizes, "lang", "left")
    )
    headers = lang_stats.select(
        "lang",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        "totals.sources",
        "totals.counts",
        zeroifnull("vocabulary").alias("vocabulary"),
    )
    assigned_stripes = skew_join(
        stripes, lang_stats.select("lang", "blocks"), "lang"
    ).select(
        "lang",
        pmod(xxhash64("term"), "blocks").alias("block"),
        "sources",
        "counts",
        "term",
    )
    return assigned_stripes.unionByName(headers, allowMissingColumns=True)


class _StripeBlock:
    """A block of one language's stripes, as a sparse term-by-source matrix of proportions."""

    def __init__(self, rows: pa.Table, config: AuditConfig) -> None:
        header = rows.filter(pc.is_null(rows["term"]))
        stripes = rows.filter(pc.is_valid(rows["term"])).sort_by("term")
        self.sources = header["sources"][0].values
        self.terms = stripes["term"].combine_chunks()
        totals = header["counts"][0].values.to_numpy()
        smoothing_total = config.smoothing * header["vocabulary"][0].as_py()

        self._lengths = pc.list_value_length(stripes["counts"]).to_numpy()
        self._offsets, self._term = (
            lengths_to_offsets(self._lengths),
            expand_run_lengths(self._lengths)[0],
        )
        self._source = pc.index_in(
            pc.list_flatten(stripes["sources"]), self.sources
        ).to_numpy()
        counts = pc.list_flatten(stripes["counts"]).to_numpy()
        lang_counts = np.diff(lengths_to_offsets(counts)[self._offsets])
        self._share = scaled_proportions(
            counts + config.smoothing, totals[self._source] + smoothing_total
        )
        self._absent_share = scaled_proportions(
            np.full(len(totals), config.smoothing), totals + smoothing_total
        )
        self._language_share = scaled_proportions(
            lang_counts + config.smoothing, totals.sum() + smoothing_total
        )

    def cells_by_source(self) -> list[np.ndarray]:
        """Return the cell indices of each source, ordered by term."""
        sizes = np.bincount(self._source, minlength=len(self.sources))
        return np.split(np.argsort(self._source, kind="stable"), np.cumsum(sizes)[:-1])

    def best_terms(self, cells: np.ndarray, top_k: int) -> tuple[pa.Array, np.ndarray]:
        """Return a source's most overrepresented terms and their divergence from the language."""
        overrepresented = cells[
            self._share[cells] > self._language_share[self._term[cells]]
        ]
        divergences = _divergence(
            self._share[overrepresented],
            self._language_share[self._term[overrepresented]],
        )
        top_indices = np.argsort(-divergences, kind="stable")[:top_k]
        return (
            self.terms.take(self._term[overrepresented[top_indices]]),
            divergences[top_indices],
        )

    def half_divergences(self, source: int, cells: np.ndarray) -> np.ndarray:
        """Return the partial divergence of ``source`` from each other source.

        The values for (a, b) and (b, a) sum to the pair's divergence. Terms missing from both
        sources all contribute the same value, so only this source's terms are scanned. A term
        present in both is counted by the source with the lower index.
        """
        is_later = np.arange(len(self.sources)) > source
        baseline = _divergence(self._absent_share[source], self._absent_share)
        sums = baseline * len(self.terms) * is_later
        chunk_size = -(-_DENSE_CELLS // len(is_later))
        for start in range(0, len(cells), chunk_size):
            chunk = cells[start : start + chunk_size]
            rows, positions = expand_run_lengths(self._lengths[self._term[chunk]])
            term_cells = self._offsets[self._term[chunk]][rows] + positions
            source_ids = self._source[term_cells]
            dense = np.tile(self._absent_share, (len(chunk), 1))
            dense[rows, source_ids] = self._share[term_cells]
            deltas = _divergence(self._share[chunk, None], dense) - baseline
            deltas[rows, source_ids] *= is_later[source_ids]
            sums += deltas.sum(axis=0)
        return sums


def _score_blocks(blocks: DataFrame, config: AuditConfig) -> DataFrame:
    """Compute each block's top terms and partial divergences, one source at a time."""

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        block = _StripeBlock(rows, config)
        string_type = rows["lang"].type
        for source, cells in enumerate(block.cells_by_source()):
            results = {
                "term": block.best_terms(cells, config.top_terms),
                "pair": (block.sources, block.half_divergences(source, cells)),
            }
            for part, (items, values) in results.items():
                keys = (
                    rows["lang"][0],
                    block.sources[source],
                    pa.scalar(part, string_type),
                )
                columns = [*(pa.repeat(key, len(items)) for key in keys), items, values]
                yield pa.record_batch(
                    columns, ["lang", "source", "part", "item", "value"]
                )

    return blocks.groupBy("lang", "block").applyInArrow(
        score_block, _PARTIAL_RESULT_SCHEMA
    )


def _string_or_empty(name: str) -> Column:
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compare each ``source`` of a ``lang`` with its other sources and with the whole language.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A null text, language or
    source is treated as an empty string, and duplicate rows each count. For every retained term, a
    source has a proportion p, the ``scaled_proportions`` of its smoothed count. Its divergence from
    another proportion q is ``floor((p - q)^2 / (p + q))``. Sources without terms are included.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the items are all other sources, with the divergence summed over all retained terms
    (0 if there are none). Where it is ``term``, they are the source's most overrepresented terms
    relative to the language. Items are ranked by descending value, with ties broken by their UTF-8
    bytes.
    """
    texts = docs.select(*map(_string_or_empty, ("lang", "source", "text")))
    stripes = term_stripes(texts, config.max_cells).filter(
        col("documents") >= config.min_documents
    )
    blocks = _assign_blocks(
        staged(stripes), texts.select("lang", "source"), config.max_cells
    )

    is_pair = col("part") == "pair"
    forward_key = struct("source", "item")
    reverse_key = struct(col("item").alias("source"), col("source").alias("item"))
    keys = when(is_pair, array(forward_key, reverse_key)).otherwise(array(forward_key))
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    return (
        _score_blocks(blocks, config)
        .filter(~is_pair | (col("source") != col("item")))
        .select("lang", "part", "value", inline(keys))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(is_pair | (col("rank") <= config.top_terms))
    )
