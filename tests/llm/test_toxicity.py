"""Test toxicity severity grading on held-out texts. The insults are made up for the tests."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import left, lit, pmod, xxhash64

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    replace_words,
    generate_text,
)
from tillcast.llm import toxicity
from tillcast.llm.ordinal import OrdinalRegression, SparseRows
from tillcast.llm.queries import read_table, toxicity_grades
from tillcast.llm.toxicity import fit_toxicity

INSULTS = ["dimwick", "grubnose", "rotspleen"]
INSULTS_BY_GRADE = {0: [], 1: INSULTS[:1], 3: INSULTS[:2], 4: INSULTS}
LABEL_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed, grade):
    rng = Random(seed)
    words = generate_text(rng.randint(40, 160), seed).split()
    words += [
        f"“{insult.title()}{rng.choice(['', 's', 'ed'])}”"
        for insult in INSULTS_BY_GRADE[grade] * 2
    ]
    return " ".join(rng.sample(words, len(words)))


def grade_for_id(doc_id):
    return (0, 0, 0, 0, 0, 1, 3, 4)[doc_id % 8]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(n, generate_graded_text(n, grade_for_id(n))) for n in range(400)],
        ],
    )
    edge_case_labels = [
        (None, 4),
        (0, None),
        (7, 0),
        (900, 0),
        (904, 0),
        (904, 0),
        (12345, 4),
    ]
    labels = [(n, grade_for_id(n)) for n in range(400)] + edge_case_labels
    return fit_toxicity(
        docs_df, documents(spark, labels, LABEL_SCHEMA), max_examples=350
    )


def test_predicts_grade_and_severity_on_held_out_texts(spark, model):
    assert model.grades.tolist() == list(INSULTS_BY_GRADE) and all(
        np.diff(model.regression.thresholds) > 0
    )
    docs_df = documents(
        spark,
        [(n, generate_graded_text(n, grade_for_id(n))) for n in range(1000, 1200)],
    )
    rows = model.score(docs_df).collect()
    assert np.mean([row.grade == grade_for_id(row.doc_id) for row in rows]) > 0.95
    assert np.mean([abs(row.severity - grade_for_id(row.doc_id)) for row in rows]) < 0.1
    assert all(row.toxic == (grade_for_id(row.doc_id) > 0) for row in rows)


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark, model):
    long_toxic_text = f"{generate_text(50_000, 'calm')} {generate_graded_text(2, 1)}"
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, long_toxic_text), (None, generate_graded_text(1, 1))],
    )
    assert_filtered_rows(model.drop_toxic(docs_df), docs_df, EDGE_CASE_ROWS)


def test_scores_match_brute_force_over_all_passages(spark, model):
    weights = dict(zip(model.cues.tolist(), model.regression.weights, strict=True))

    def score_passage(words, length):
        counts = Counter(
            toxicity._hash_features(pa.array([" ".join(words)]))[1].tolist()
        )
        scale = math.sqrt(2 / (1 + length / 150))
        return sum(
            weights.get(feature, 0) * math.log1p(n * scale)
            for feature, n in counts.items()
        )

    def brute_force_scores(words):
        passages = [words[start : start + 200] for start in range(0, len(words), 100)]
        max_score = max(
            [
                score_passage(words, len(words)),
                *(score_passage(p, 200) for p in passages),
            ]
        )
        exceedance_probs = [
            1 / (1 + math.exp(threshold - max_score))
            for threshold in model.regression.thresholds
        ]
        return (
            float(np.diff(list(INSULTS_BY_GRADE)) @ exceedance_probs),
            exceedance_probs[0],
        )

    rng, texts = Random(0), []
    for length in (0, 1, 199, 200, 201, 299, 300, 301, 400, 2000) * 4:
        words = generate_text(length, rng.random()).split()
        texts.append([rng.choice(INSULTS) if rng.random() < 0.01 else w for w in words])
    scores_df = model.score(documents(spark, enumerate(map(" ".join, texts))))
    expected = [(n, *brute_force_scores(words)) for n, words in enumerate(texts)]
    assert_rows_equal(
        scores_df.select("doc_id", "severity", "toxic_probability"), expected
    )


def test_unmatched_labels_and_duplicates_do_not_count_toward_max_examples(spark):
    rows = [
        (n, generate_graded_text(n, grade_for_id(n)), grade_for_id(n))
        for n in range(300)
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, grade int")
    extra_labels_df = spark.range(10**6, 2 * 10**6).selectExpr(
        "id AS doc_id", "0 AS grade"
    )
    duplicates_df = extra_labels_df.filter("doc_id % 100 = 0").withColumn(
        "text", lit(rows[0][1])
    )
    labels_df = docs_df.select("doc_id", "grade").union(extra_labels_df)
    expected_model = fit_toxicity(docs_df, docs_df, max_examples=250)
    actual_model = fit_toxicity(
        docs_df.unionByName(duplicates_df, True), labels_df, max_examples=250
    )
    assert len(expected_model.cues) and np.array_equal(
        expected_model.cues, actual_model.cues
    )
    assert np.array_equal(
        expected_model.regression.weights, actual_model.regression.weights
    )


def test_detects_held_out_toxic_text_padded_with_5000_clean_words(
    spark, large_corpus_dir
):
    docs_df, labels_df = (
        read_table(spark, large_corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64(left("text", lit(40))), lit(4)) == 0
    fitted_model = fit_toxicity(docs_df.filter(~is_held_out), labels_df, grade="toxic")
    held_out_rows = (
        docs_df.filter(is_held_out)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    toxic_texts, clean_texts = (
        [row.text for row in held_out_rows if row.toxic == label] for label in (1, 0)
    )
    words = " ".join(clean_texts).split()
    long_texts = [
        " ".join(words[start : start + 5000])
        for start in range(0, len(words) - 5000, 5000)
    ]

    def compute_toxic_rate(texts):
        scores_df = fitted_model.score(documents(spark, enumerate(texts)))
        return np.mean([row.toxic for row in scores_df.collect()])

    padded_texts = [
        f"{text} {long_texts[n % len(long_texts)]}"
        for n, text in enumerate(toxic_texts)
    ]
    assert (
        compute_toxic_rate(toxic_texts) >= 0.9
        and compute_toxic_rate(padded_texts) >= 0.9
    )
    assert (
        compute_toxic_rate(clean_texts) < 0.01 and compute_toxic_rate(long_texts) < 0.1
    )


def test_report_agrees_with_training_labels(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in toxicity_grades(spark, corpus_dir).collect()
    }
    assert set(rows_by_id) == {
        doc_id for (doc_id,) in query_duckdb(corpus_dir, "SELECT doc_id FROM documents")
    }
    assert all(
        row.toxic == row.grade == (row.severity > 0.5) for row in rows_by_id.values()
    )
    labels = query_duckdb(corpus_dir, "SELECT doc_id, toxic FROM labels")
    assert (
        np.mean([rows_by_id[doc_id].grade == toxic for doc_id, toxic in labels]) > 0.95
    )


def test_near_duplicates_of_one_toxic_text_do_not_mask_other_insults(spark):
    # A synthetic text with a distinct insult. Its near-duplicates are a third of the labelled rows.
    toxic_text = f"{generate_text(800, 'rant', 'ag ob ix eth um yl osk ir'.split())} snarfgut snarfgut"
    rows = [
        (n, generate_graded_text(n, grade_for_id(n)), grade_for_id(n))
        for n in range(400)
    ]
    rows += [(n, replace_words(toxic_text, n), 1) for n in range(400, 600)]
    labelled_df = documents(spark, rows, "doc_id long, text string, grade int")
    fitted_model = fit_toxicity(labelled_df, labelled_df)
    held_out_rows = [
        (n, generate_graded_text(n, grade_for_id(n))) for n in range(1000, 1200)
    ]
    docs_df = documents(spark, [*held_out_rows, (1, replace_words(toxic_text, 1))])
    flagged_ids = {
        row.doc_id for row in fitted_model.score(docs_df).collect() if row.toxic
    }
    assert flagged_ids == {1} | {n for n, _ in held_out_rows if grade_for_id(n) > 0}


def test_distributed_fit_matches_driver_fit(spark, many_partitions, monkeypatch):
    rows = [
        (n, generate_graded_text(n, grade_for_id(n)), grade_for_id(n))
        for n in range(200)
    ] + [(200, "", 0)]
    labelled_df = documents(spark, rows, "doc_id long, text string, grade int")
    # Each distributed gradient step is a Spark job, and a few are enough to compare the two fits.
    original_descend = OrdinalRegression.descend
    monkeypatch.setattr(
        OrdinalRegression, "descend", lambda *args: original_descend(*args[:4], steps=8)
    )
    driver_model = fit_toxicity(labelled_df, labelled_df).regression
    monkeypatch.setattr(toxicity, "_COLLECTED_ENTRIES", 0)
    monkeypatch.delattr(OrdinalRegression, "fit")
    distributed_model = fit_toxicity(labelled_df, labelled_df).regression
    assert driver_model.weights.any() and distributed_model.weights == pytest.approx(
        driver_model.weights
    )
    assert distributed_model.thresholds == pytest.approx(driver_model.thresholds)


def test_single_training_grade_warns_and_predicts_constant(spark, caplog):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    scores_df = fit_toxicity(docs_df, documents(spark, [(1, 2)], LABEL_SCHEMA)).score(
        docs_df
    )
    assert_rows_equal(scores_df, [(doc_id, 2.0, 2, 1.0, True) for doc_id in (1, 2)])
    assert "every text gets grade 2" in caplog.text


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.4, (6000, 4)).astype(float)
    features = SparseRows(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    weights, thresholds = [2, 1, 0.5, 0], [0.5, 2, 4]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    fitted_model = OrdinalRegression.fit(features, grades, l1=0)
    assert fitted_model.weights == pytest.approx(weights, abs=0.12)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.15)
