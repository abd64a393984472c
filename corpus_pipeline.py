"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns.
See each stage's operator for how it handles nulls, empty texts, duplicate rows and empty tables.
For rows with the same ID and text, both deduplication stages keep the row whose remaining columns
sort first.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tillcast.llm.mixing import mix_documents
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, read_table
from tillcast.llm.toxicity import fit_toxicity
from tillcast.session import build_session
from tillcast.sources.scratch import new_scratch_path, run_staged_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic."""
    return fit_toxicity(
        docs, read_table(spark, sf_dir, "labels"), grade="toxic"
    ).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the longest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source by weight, returning one row per contiguous word span of a document.

    Adds ``copy``, ``first_word`` and ``n_chars``, overwriting any input columns with those names.
    """
    return mix_documents(docs, SOURCE_WEIGHTS, TRAINING_MIX).withColumn(
        "n_chars", length("text").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Intermediate files are deleted once no downstream stage needs them.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_staged_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
