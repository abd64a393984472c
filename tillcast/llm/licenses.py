"""License notice detection using MinHash LSH over sliding windows.

A notice is too small a part of its document for a document-level MinHash to detect. Texts are
therefore split into short overlapping windows, and MinHash bands are computed over each window's
word bigrams. The bands are looked up in a broadcast template index during the scan, and candidate
shingles are verified by an exact match against the window. Document text is never shuffled.

The overlap ensures that every shingle of a text is fully contained in some window. That window's
bigrams are a superset of the shingle's, which gives a lower bound on their Jaccard similarity
regardless of the surrounding text. The number of bands is derived from that bound.

Licenses in the same family differ by only a word or two, such as a version. Matched shingles must
therefore align with the template, and all that distinguish it from its siblings must be present.
"""

import random
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    split_for_broadcast,
    document_key,
    skew_join,
    text_or_empty,
    join_findings,
)
from tillcast.llm.license_templates import LICENSE_TEMPLATES
from tillcast.operators.reshape import union_all
from tillcast.sources.literals import literal_frame
from tillcast.sources.scratch import staged

SHINGLE_WORDS = 5
WINDOW_WORDS = 7
ROWS_PER_BAND = 2
# Minimum fraction of a template's shingles that another license's template needs to be its sibling.
SIBLING_SHARE = 0.5
# Roughly tens of megabytes. A larger index is split into parts, each requiring its own scan.
MAX_BROADCAST_BANDS = 400_000

_STRIDE = WINDOW_WORDS - SHINGLE_WORDS + 1
_PAIR_COLUMNS = [f"pair_{offset}" for offset in range(WINDOW_WORDS - 1)]


def miss_probability(bigram_counts: Iterable[int], num_bands: int) -> float:
    """Return an upper bound on the probability that LSH misses any of a template's shingles.

    ``bigram_counts`` holds the number of distinct word bigrams in each shingle.
    """
    return sum(
        (1 - (n / len(_PAIR_COLUMNS)) ** ROWS_PER_BAND) ** num_bands
        for n in bigram_counts
    )


def min_required_bands(templates: Sequence[Sequence[int]], max_miss: float) -> int:
    """Return the fewest bands that keep ``miss_probability <= max_miss`` for every template."""
    if not 0 < max_miss < 1:
        raise ValueError("max_miss must lie between 0 and 1")
    return next(
        b
        for b in count(1)
        if all(miss_probability(t, b) <= max_miss for t in templates)
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _explode_windows(texts: DataFrame, size: int, stride: int) -> DataFrame:
    """Explode ``words`` into sliding ``window`` rows with a ``start``. The last may be shorter."""
    max_start = greatest(F.size("words") - size + stride - 1, lit(0))
    starts = texts.withColumn(
        "start", explode(sequence(lit(0), max_start, lit(stride)))
    )
    window = F.slice("words", col("start") + 1, size)
    return starts.withColumn("window", window).drop("words")


def _with_pair_hashes(windows: DataFrame) -> DataFrame:
    """Add a 31-bit hash column for each word bigram, null past the end of the window."""

    def hash_bigram(offset: int) -> Column:
        hashed = xxhash64(get("window", offset), get("window", offset + 1))
        return when(F.size("window") > offset + 1, shiftrightunsigned(hashed, 33))

    return windows.withColumns(
        {name: hash_bigram(offset) for offset, name in enumerate(_PAIR_COLUMNS)}
    )


def _with_bands(windows: DataFrame, num_bands: int) -> DataFrame:
    """Return a row per window and LSH ``band``. Permutations use odd multipliers modulo 2^32."""
    random_bits = random.Random(0).getrandbits
    multipliers = [
        [random_bits(32) | 1 for _ in range(ROWS_PER_BAND)] for _ in range(num_bands)
    ]
    multipliers_sql = ", ".join(
        f"array({', '.join(f'{m}L' for m in band)})" for band in multipliers
    )
    minhashes = [
        least(
            *[
                (col(p) * col("factors")[row]).bitwiseAND(2**32 - 1)
                for p in _PAIR_COLUMNS
            ]
        )
        for row in range(ROWS_PER_BAND)
    ]
    return (
        windows.withColumn("factors", explode(expr(f"array({multipliers_sql})")))
        .withColumn("band", xxhash64(*minhashes))
        .drop("factors", *_PAIR_COLUMNS)
    )


def _template_shingles(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return a row per shingle (``window``) with its ``template``, ``license`` and ``start``."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = literal_frame(
        spark, rows, template="int", license="string", text="string"
    )
    tokenized = templates_df.select("template", "license", _tokenize()).filter(
        F.size("words") > 1
    )
    return staged(_with_pair_hashes(_explode_windows(tokenized, SHINGLE_WORDS, 1)))


def _build_template_index(
    shingles: DataFrame, max_miss: float
) -> tuple[DataFrame, int]:
    """Return the LSH index of distinct shingles and the number of bands per shingle."""
    num_bigrams = F.size(array_distinct(array_compact(array(*_PAIR_COLUMNS))))
    bigram_counts = shingles.groupBy("template").agg(
        collect_list(num_bigrams).alias("pairs")
    )
    num_bands = min_required_bands(
        [row.pairs for row in bigram_counts.collect()], max_miss
    )
    distinct_shingles = shingles.select(
        col("window").alias("shingle"), *_PAIR_COLUMNS
    ).distinct()
    return staged(_with_bands(distinct_shingles, num_bands)), num_bands


def _annotate_template_shingles(shingles: DataFrame) -> DataFrame:
    """Return each ``shingle`` with its ``offset``, ``telling`` flag and ``template`` metadata.

    ``telling`` marks distinguishing shingles, which are missing from at least one sibling.
    ``template`` is a struct that includes the total and distinguishing shingle counts.
    """
    distinct_shingles = shingles.select("template", "license", "window").distinct()
    sizes = distinct_shingles.groupBy("template").agg(F.count("*").alias("size"))
    shared = distinct_shingles.join(
        distinct_shingles.toDF("other", "its_license", "window"), "window"
    )
    siblings = (
        shared.filter(col("license") != col("its_license"))
        .groupBy("template", "other")
        .agg(collect_list("window").alias("common"))
        .join(sizes, "template")
        .filter(F.size("common") >= SIBLING_SHARE * col("size"))
        .select("template", "common")
    )
    is_distinguishing = coalesce(
        bool_or(~array_contains("common", col("window"))), lit(False)
    )
    with_siblings = distinct_shingles.join(siblings, "template", "left")
    flagged = with_siblings.groupBy(*distinct_shingles.columns).agg(
        is_distinguishing.alias("telling")
    )
    by_template = Window.partitionBy("template")
    metadata = struct(
        col("template").alias("number"),
        "license",
        F.count("*").over(by_template).alias("shingles"),
        count_if("telling").over(by_template).alias("telling"),
    )
    return (
        flagged.withColumn("described", metadata)
        .join(shingles, ["template", "window"])
        .select("window", "start", "telling", "described")
        .toDF("shingle", "offset", "telling", "template")
    )


def _can_collide(shingles: DataFrame) -> Column:
    """Build a prefilter for windows that share a bigram with a template. No others can collide."""
    (hashes,) = (
        shingles.select(explode(array(*_PAIR_COLUMNS))).agg(collect_set("col")).first()
    )
    hashes_sql = ", ".join(f"{bigram_hash}L" for bigram_hash in hashes) or "NULL"
    return expr(" OR ".join(f"{name} IN ({hashes_sql})" for name in _PAIR_COLUMNS))


def _find_shingle_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``document`` and ``position`` of each exact match of a candidate ``shingle``."""
    window_offset = explode(lit(list(range(WINDOW_WORDS - 1)))).alias("skipped")
    return (
        probes.join(index, "band")
        .filter(contains(array_join("window", " "), array_join("shingle", " ")))
        .select("*", window_offset)
        .filter(
            F.slice("window", col("skipped") + 1, F.size("shingle")) == col("shingle")
        )
        .select(
            "document", "shingle", (col("start") + col("skipped")).alias("position")
        )
        .distinct()
    )


def _find_license_notices(hits: DataFrame, min_containment: float) -> DataFrame:
    """Find word spans that match a template, from ``first`` (inclusive) to ``after`` (exclusive).

    Each hit implies a start position for the template. Inserted or deleted words shift that
    position, so it may vary by as many words as the number of shingles allowed to be missing.
    """
    template = col("template")
    position = col("position")
    alignments = hits.groupBy(
        "document", "template", (position - col("offset")).alias("begin")
    ).agg(
        collect_set(struct(xxhash64("shingle"), "telling")).alias("found"),
        F.min(position).alias("first"),
        F.max(position + F.size("shingle")).alias("after"),
    )
    tolerance = floor((1 - min_containment) * template["shingles"] + 1e-9)
    scaled_start = col("begin") / (tolerance + 0.5)
    within_tolerance = (
        Window.partitionBy("document", "template")
        .orderBy(scaled_start)
        .rangeBetween(0, 1)
    )
    matched = col("found")
    return (
        alignments.withColumns(
            {
                "found": array_distinct(
                    flatten(collect_list("found").over(within_tolerance))
                ),
                "first": F.min("first").over(within_tolerance),
                "after": F.max("after").over(within_tolerance),
            }
        )
        .withColumn("containment", F.size(matched) / template["shingles"])
        .filter(col("containment") >= min_containment)
        .filter(
            F.size(F.filter(matched, lambda shingle: shingle["telling"]))
            == template["telling"]
        )
    )


def _drop_nested_notices(notices: DataFrame) -> DataFrame:
    """Drop notices contained in a longer match, such as ``MIT`` within ``MIT-0``."""
    extent = struct("after", -col("first"))
    max_extent = F.max(extent).over(Window.partitionBy("document").orderBy("first"))
    return notices.withColumn("is_outermost", extent == max_extent).filter(
        "is_outermost"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    max_miss: float = 1e-4,
    max_broadcast_bands: int = MAX_BROADCAST_BANDS,
) -> DataFrame:
    """Detect the licenses in each row using ``templates``, a sequence of (license, text) pairs.

    A template matches when a single span of text contains at least ``min_containment`` of its
    distinct five-word shingles, including all that distinguish it from sibling templates. Matches
    nested in a longer match are dropped. A template under five words is a single shingle, and one
    under two words never matches. Words are lowercased runs of letters and digits. The probability
    of underestimating a containment score is at most ``max_miss``. A text that only mentions a
    license using a template's wording also matches.

    Returns ``doc_id``, ``licenses`` (sorted; empty for null and empty texts), and the ``license``
    and ``containment`` of the best match (null if there is none). Ties are broken by longest
    template, then by license name.
    """
    shingles = _template_shingles(docs.sparkSession, templates)
    index, num_bands = _build_template_index(shingles, max_miss)

    windows = _explode_windows(
        docs.select(document_key(), _tokenize()), WINDOW_WORDS, _STRIDE
    )
    probes = _with_bands(
        _with_pair_hashes(windows).filter(_can_collide(shingles)), num_bands
    )
    index_parts = split_for_broadcast(index, "band", max_broadcast_bands)
    occurrences = union_all(
        staged(_find_shingle_matches(probes, part)) for part in index_parts
    )
    hits = skew_join(
        occurrences, staged(_annotate_template_shingles(shingles)), "shingle"
    )
    license_name = col("template.license")
    containment = col("containment")
    sort_key = struct(
        -containment, -col("template.shingles"), license_name, containment
    )
    matches = (
        _drop_nested_notices(_find_license_notices(hits, min_containment))
        .groupBy("document")
        .agg(collect_set(license_name).alias("licenses"), F.min(sort_key).alias("best"))
    )
    licenses = sort_array(coalesce("licenses", array())).alias("licenses")
    results = join_findings(docs.select(document_key()), matches)
    return results.select(
        "document.doc_id", licenses, "best.license", "best.containment"
    )
