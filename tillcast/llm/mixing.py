"""Mix data sources to target weights by sampling fixed-size blocks of words.

1. Each source's documents are ordered by a seeded hash and split into bounded-size shards.
2. The budget is allocated by weight. A source too small for its share contributes all of its words
   up to the repeat limit, and the remainder is redistributed among the other sources.
3. Sainte-Laguë apportionment converts those targets into whole blocks per source, and then into an
   integer quota per shard.
4. Each shard is read as a circular buffer of blocks, starting at a seeded block and wrapping around
   for each repeat until its quota is met. Because its documents are in seeded random order, this
   yields a random sample in which at most two documents are split.

A shard's selection is just an offset and a length, so blocks are never materialized or shuffled and
can be small. Planning uses only word counts, and neither a single source nor the list of sources
has to fit in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.apportionment import (
    allocate_sainte_lague,
    compute_water_filling_level,
)
from tillcast.llm.documents import (
    document_key,
    first_row,
    skew_join,
    to_keyed_rows,
    text_or_empty,
)
from tillcast.operators.joins import attach, join_stats
from tillcast.operators.ranking import add_row_number, running_total
from tillcast.sources.literals import literal_frame
from tillcast.sources.scratch import staged

# Adds a non-negative ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightsFn = Callable[[DataFrame], DataFrame]

# In Spark regexes, whitespace covers only the space character and ASCII codes 9 to 13.
_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class MixConfig:
    """Size and granularity settings for a data mix.

    ``budget`` is a multiple of the total word count, and no word is sampled more than
    ``max_repeats`` times. Targets are rounded to blocks of ``block_words`` words.
    """

    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 16
    shard_words: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.max_repeats, self.block_words, self.shard_words)
        if self.budget < 0 or min(counts) < 1:
            raise ValueError("a mix needs a budget of 0 or more and positive counts")


def named_weights(weights: Mapping[str | None, float]) -> WeightsFn:
    """Return a function that assigns weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        spark = sources.sparkSession
        weights_df = literal_frame(
            spark, weights.items(), source="string", weight="double"
        )
        return attach(sources, broadcast(weights_df), ["source"]).fillna(
            {"weight": 0.0}
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightsFn:
    """Return a function that cycles ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pattern_idx = ((col("place") - 1) % len(pattern)).cast("int")
        weight = get(lit([float(value) for value in pattern]), pattern_idx).alias(
            "weight"
        )
        return add_row_number(sources, [asc_nulls_last("source")]).select(
            *sources.columns, weight
        )

    return add_weights


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _source_targets(
    shards: DataFrame, weights_fn: WeightsFn, config: MixConfig
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``. ``everything`` flags capped sources."""
    sizes = staged(
        shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    )
    sources = staged(
        weights_fn(sizes).withColumn("cap", col("source_size") * config.max_repeats)
    )
    (total_words,) = sources.agg(zeroifnull(F.sum("source_size"))).first()
    target = least(
        "cap",
        col("weight")
        * compute_water_filling_level(sources, config.budget * total_words),
    )
    is_capped = (target >= col("cap")).alias("everything")
    return sources.select("source", "source_size", target.alias("target"), is_capped)


def _shard_quotas(
    shards: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the shards with their source statistics and a word ``quota`` allocated in blocks."""
    needs_allocation = ~col("everything") & (col("target") > 0)
    # Sum as decimal: a sum of doubles is order-dependent and could round to a different block count.
    (total,) = (
        targets.filter(needs_allocation)
        .agg(F.sum(col("target").cast("decimal(28,6)")))
        .first()
    )
    num_blocks = lit(round((total or 0) / config.block_words))
    eligible = targets.filter(needs_allocation).withColumns(
        {"votes": col("target"), "house": num_blocks}
    )
    allocated = allocate_sainte_lague(eligible, "source").select(
        *targets.columns, col("seats").alias("house")
    )
    sources = allocated.unionByName(
        targets.filter(~needs_allocation), allowMissingColumns=True
    )
    shards = staged(join_stats(shards, sources, ["source"]))

    eligible = shards.filter(needs_allocation & (col("shard_size") > 0))
    allocated = allocate_sainte_lague(
        eligible.withColumn("votes", col("shard_size")), "shard", ["source"]
    )
    ineligible = shards.filter(~needs_allocation | (col("shard_size") == 0))
    allocated_words = when(~col("everything"), zeroifnull("seats") * config.block_words)
    quota = least(col("shard_size") * config.max_repeats, allocated_words)
    return allocated.unionByName(ineligible, allowMissingColumns=True).withColumn(
        "quota", quota
    )


def _selected_spans(config: MixConfig) -> Column:
    """Return the contiguous spans of a document that its shard's quota covers in each epoch."""
    shard_size = greatest("shard_size", lit(1))
    doc_size = col("size")
    random_offset = pmod(xxhash64(lit(config.seed), "source", "shard"), shard_size)
    aligned_offset = random_offset - random_offset % config.block_words
    # Epoch start relative to the document's first word. A wrapped range starts one shard earlier.
    epoch_start = aligned_offset - (col("preceding") - col("shard_start"))

    def get_epoch_spans(epoch: Column) -> Column:
        remaining = col("quota") - epoch * shard_size

        def clip_span(start: Column, end: Column) -> Column:
            clipped_start = greatest(start, lit(0).cast("long"))
            num_words = least(end, doc_size) - clipped_start
            return struct(
                epoch.alias("copy"),
                clipped_start.alias("start"),
                num_words.alias("words"),
            )

        parts = [
            clip_span(start, start + remaining)
            for start in (epoch_start - shard_size, epoch_start)
        ]
        return when(
            remaining >= shard_size, array(clip_span(lit(0), doc_size))
        ).otherwise(array(*parts))

    spans = flatten(transform(lit(list(range(config.max_repeats))), get_epoch_spans))
    return F.filter(spans, lambda span: span["words"] > 0)


def _selected_word_count() -> Column:
    return aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span["words"]
    )


def plan_mix(
    docs: DataFrame, weights_fn: WeightsFn, config: MixConfig = MixConfig()
) -> DataFrame:
    """Plan which word spans to sample from each row. ``docs`` must also have a ``source`` column.

    Words are delimited by ASCII whitespace, and texts without words contribute nothing. Null is
    treated as a separate source, and duplicate rows are counted individually. The result depends
    only on the rows and the seed, not on row order or partitioning.

    Returns ``document``, ``doc_id``, ``source``, ``shard``, ``size`` (in words), ``source_size``,
    the source's ``target``, ``taken`` (words sampled, including repeats) and ``spans``: structs of
    ``copy`` (zero-based epoch), ``start`` (zero-based word offset) and ``words`` (span length).
    """
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = docs.select(document_key(), col("source").cast("string"), word_count)
    # The ID only breaks ties between duplicates, and lets a heavily duplicated row span several tasks.
    numbered = staged(sizes.withColumn("number", monotonically_increasing_id()))
    hashed = numbered.withColumn("draw", xxhash64(lit(config.seed), "document"))
    with_offsets = running_total(
        hashed, "size", ["draw", "document", "number"], ["source"]
    )
    shard = _int_div(col("preceding"), config.shard_words).alias("shard")
    sharded_docs = staged(with_offsets.select(*sizes.columns, "preceding", shard))
    shards = staged(
        sharded_docs.groupBy("source", "shard").agg(
            F.min("preceding").alias("shard_start"), F.sum("size").alias("shard_size")
        )
    )

    quotas = _shard_quotas(shards, _source_targets(shards, weights_fn, config), config)
    shard_plan = staged(
        quotas.select(*shards.columns, "source_size", "target", "quota")
    )

    return (
        join_stats(sharded_docs, shard_plan, ["source", "shard"])
        .withColumn("spans", _selected_spans(config))
        .select(
            *(
                "document",
                "document.doc_id",
                "source",
                "shard",
                "size",
                "source_size",
                "target",
            ),
            _selected_word_count().alias("taken"),
            "spans",
        )
    )


def mix_documents(
    docs: DataFrame, weights_fn: WeightsFn, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mixed corpus, with one row per contiguous word span selected by ``plan_mix``.

    ``text`` is unchanged if the span covers the whole document. Otherwise it holds the span's words
    with their trailing whitespace, so non-adjacent words are never joined. ``copy`` is the epoch
    index and ``first_word`` is the span's offset in its document; both overwrite existing columns
    with those names. A document that appears in several sources is sampled separately under each
    source, with the other columns taken from its ``first_row`` in that source.
    """
    join_key = struct("document", "source").alias("holding")
    spans = plan_mix(docs, weights_fn, config).select(join_key, "size", inline("spans"))
    words = regexp_extract_all("row.text", lit(rf"{_WORD_PATTERN}\s*"), 0)
    span_words = F.slice(
        words, (col("start") + 1).cast("int"), col("words").cast("int")
    )
    is_full_doc = col("words") == col("size")
    text = when(is_full_doc, col("row.text")).otherwise(array_join(span_words, ""))
    row = col("row").withField("text", text)
    row = row.withField("copy", col("copy")).withField("first_word", col("start"))
    keyed_rows = to_keyed_rows(docs).withColumn(
        "source", col("row.source").cast("string")
    )
    deduplicated = (
        keyed_rows.select(join_key, "row").groupBy("holding").agg(first_row(docs))
    )
    return (
        skew_join(staged(spans), deduplicated, "holding")
        .select(row.alias("row"))
        .select("row.*")
    )
