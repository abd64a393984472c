"""Tests that each pipeline stage removes only the rows seeded for it. Toxic terms are synthetic."""

from collections import Counter
from itertools import cycle
from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    replace_words,
    generate_text,
)
from tillcast.sources.scratch import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(25, "question")

CLEAN_ROWS = [(n, generate_text(120, n)) for n in range(150)]
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (n, f"{generate_text(60, n)} dimwick, dimwick {generate_text(9, -n)}")
        for n in range(200, 240)
    ],
    "exact_dedup": [
        (300 + n, CLEAN_ROWS[n % 2][1].replace(" ", "\n", n)) for n in range(50)
    ],
    "near_dedup": [
        (400 + n, replace_words(CLEAN_ROWS[n][1], 50)[:-20]) for n in range(5)
    ],
    "decontamination": [(500, f"{generate_text(90, 500)} {QUESTION}")],
}
BAD_ROWS_BY_STAGE["exact_dedup"] += [
    EDGE_CASE_ROWS[4],
    *[row for row in EDGE_CASE_ROWS if not row[1]],
]
CLEAN_ROWS += {row for row in EDGE_CASE_ROWS if row[1]}


def test_each_stage_removes_only_its_bad_rows(spark, tmp_path):
    remaining = Counter(CLEAN_ROWS) + Counter(
        row for rows in BAD_ROWS_BY_STAGE.values() for row in rows
    )
    sources = cycle(["web", "books", None])
    rows = [(*row, None, next(sources), None) for row in remaining.elements()]
    labels = [(n, int(n >= 200)) for n in range(0, 240, 2)]
    documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = documents(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = original_docs = documents(spark, rows, SCHEMA)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs, remaining = staged(stage(spark, docs, tmp_path)), remaining - Counter(
            BAD_ROWS_BY_STAGE[name]
        )
        assert_filtered_rows(docs, original_docs, remaining.elements())

    mixed_rows = mix_stage(spark, docs, tmp_path).collect()
    word_count = sum(len(text.encode().split()) for _, text in remaining)
    assert (
        abs(
            sum(len(row.text.encode().split()) for row in mixed_rows) / word_count - 1.5
        )
        < 0.01
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_full_run_cleans_up_intermediate_staged_tables(spark, corpus_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("stage-*"))
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    (result_path,) = set(checkpoint_dir.glob("stage-*")) - existing_paths
    assert mixed_df.count() == spark.read.parquet(str(result_path)).count() > 0


def test_empty_or_all_null_tables_return_empty_mix(spark, hollow_dir):
    assert corpus_pipeline.run(spark, hollow_dir).collect() == []
