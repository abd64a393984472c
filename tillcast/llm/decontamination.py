"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a set of 64-bit hashes. Every document n-gram probes
that set during the scan, so only candidate matches are staged and shuffled. Candidates are then
verified against the n-gram's actual words to rule out hash collisions.

Thousands of items may share an n-gram, such as boilerplate question instructions. Each match
therefore carries only a digest of its n-gram's item set, which is resolved once per document.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    split_for_broadcast,
    document_key,
    skew_join,
    to_keyed_rows,
    text_or_empty,
    join_findings,
)
from tillcast.operators.reshape import union_all
from tillcast.sources.scratch import staged

WINDOW_WORDS = 10
# About 100 MB as a hash table. Larger benchmarks are broadcast in chunks, with one scan per chunk.
MAX_BROADCAST_HASHES = 2_000_000

# Body of a regex character class matching all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _tokenize() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngrams(tokenized: DataFrame, id_col: str, lengths: Column) -> DataFrame:
    """Explode ``words`` into one row (``start``, ``ngram``) per n-gram of the given ``lengths``."""
    start, length = col("start"), col("length")
    return (
        tokenized.withColumn("length", explode(lengths))
        .withColumn("start", explode(sequence(lit(0), size("words"))))
        .filter((length > 0) & (start + length <= size("words")))
        .select(id_col, "start", F.slice("words", start + 1, length).alias("ngram"))
    )


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``ngram`` with its sorted ``items`` and their digest, ``item_set``."""
    item = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    length = least(size("words"), lit(window_words))
    item_ngrams = _explode_ngrams(
        benchmark.select(item, _tokenize()), "item", array(length)
    )
    ngrams = item_ngrams.groupBy("ngram").agg(
        sort_array(collect_set("item")).alias("items")
    )
    return staged(ngrams.withColumn("item_set", sha2(to_json("items"), 256)))


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _find_verified_matches(
    docs: DataFrame, ngrams: DataFrame, max_broadcast_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return each contaminated ``document`` with its ``item_sets`` and ``hit_words`` positions."""
    (lengths,) = ngrams.agg(collect_set(size("ngram"))).first()
    hashes = staged(ngrams.select(xxhash64("ngram").alias("hash")).distinct())

    tokenized = docs.select(document_key(), _tokenize())
    doc_ngrams = _explode_ngrams(tokenized, "document", lit(lengths or [0]))
    candidates = union_all(
        staged(doc_ngrams.join(chunk, xxhash64("ngram") == col("hash"), "left_semi"))
        for chunk in split_for_broadcast(hashes, "hash", max_broadcast_hashes)
    )
    positions = sequence("start", col("start") + size("ngram") - 1)
    return (
        skew_join(candidates, ngrams.drop("items"), "ngram")
        .groupBy("document")
        .agg(
            collect_set("item_set").alias("item_sets"),
            _sorted_union(positions).alias("hit_words"),
        )
    )


def _resolve_item_sets(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Replace the ``item_sets`` digests in staged matches with each document's sorted ``items``."""
    doc_item_sets = matches.select("document", explode("item_sets").alias("item_set"))
    item_set_lookup = ngrams.select("item_set", "items").distinct()
    items = (
        skew_join(doc_item_sets, item_set_lookup, "item_set")
        .groupBy("document")
        .agg(_sorted_union(col("items")).alias("items"))
    )
    return matches.drop("item_sets").join(items, "document")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Find the words in each row covered by an n-gram of a benchmark item (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item. A shorter item yields one n-gram,
    and an item with no words yields none. Item ids are compared as strings, with null treated as
    the empty string, and duplicate items count once. A null document has no words.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and ``items``. Both arrays
    are sorted, and empty for a clean document.
    """
    ngrams = _benchmark_ngrams(benchmark, window_words)
    matches = _resolve_item_sets(
        staged(_find_verified_matches(docs, ngrams, max_broadcast_hashes)), ngrams
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    return join_findings(
        docs.select(document_key(), n_words.alias("n_words")), matches
    ).select(
        "document.doc_id",
        "n_words",
        *[coalesce(name, array()).alias(name) for name in ("hit_words", "items")],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving duplicates."""
    matches = _find_verified_matches(docs, _benchmark_ngrams(benchmark, window_words))
    contaminated = staged(matches.select("document"))
    return skew_join(
        to_keyed_rows(docs), contaminated, "document", how="left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with matched words and their trailing separators removed from ``text``.

    Matching runs on the original text only. Clean and null texts are left unchanged.
    """
    matches = staged(
        _find_verified_matches(docs, _benchmark_ngrams(benchmark, window_words))
    )
    text = col("row.text")
    has_match = col("hit_words").isNotNull()
    tokens = when(
        has_match, regexp_extract_all(text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    )
    clean_positions = array_except(sequence(lit(0), size("pieces") - 1), "hit_words")
    cleaned = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        array_join(
            transform(clean_positions, lambda position: get("pieces", position)), ""
        ),
    )
    row = col("row").withField("text", when(has_match, cleaned).otherwise(text))
    joined = skew_join(to_keyed_rows(docs), matches, "document", how="left")
    return joined.withColumn("pieces", tokens).select(row.alias("row")).select("row.*")
