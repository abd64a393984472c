"""Corpus reports that run each operator with its production settings on a directory of tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillcast.llm.decontamination import find_contamination
from tillcast.llm.exact_dedup import DigestIndex
from tillcast.llm.jaccard_join import JaccardConfig, jaccard_components
from tillcast.llm.language_id import fit_language_identifier
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tillcast.llm.near_dedup import near_duplicate_clusters
from tillcast.llm.periodic_runs import find_runs
from tillcast.llm.source_divergence import audit_sources
from tillcast.llm.substring_dedup import remove_duplicate_substrings
from tillcast.llm.token_counts import count_paragraph_tokens
from tillcast.llm.toxicity import fit_toxicity
from tillcast.llm.warc import read_warc, write_warc
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
TRAINING_MIX = MixConfig(budget=1.5, max_repeats=2)
NEAR_DUPLICATE_JACCARD = JaccardConfig(threshold=Fraction(85, 100), shingle_words=4)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and select each group's canonical document with a new digest index."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return index.add(read_table(spark, data_dir, "documents")).drop("document")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match and a comma-separated list of all its licenses."""
    matches = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.withColumn("licenses", array_join("licenses", ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, TRAINING_MIX
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on ``labels.toxic``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels, grade="toxic").score(docs)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the records read back from them."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
    )
    return read_warc(spark, warc_dir).select(*columns)


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-paragraph token counts."""
    return count_paragraph_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        col("sections.end").alias("paragraph_ends"),
        col("sections.n_tokens").alias("paragraph_tokens"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_JACCARD
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Return each document's highest-exponent run, and digests of its runs and collapsed text.

    The exponent is length divided by period, and ties go to the earliest run. The columns describing
    that run are null for documents without runs.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    best = aggregate("runs", get("runs", 0), max_by_exponent)
    exponent = call_function("div", 1000 * col("best.length"), col("best.period"))
    return (
        find_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "best.*",
            exponent.alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
