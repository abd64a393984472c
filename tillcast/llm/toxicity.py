"""Score text toxicity with ordinal regression on sparse word features.

The features are hashed words and word stems. Spark counts them over the labelled texts and selects
all that are significantly more common in toxic ones (the model's ``cues``). The regression is
fitted on their occurrence counts in a bounded sample. A text gets the maximum grade over the full
text and its overlapping passages, so long texts don't dilute abuse. Scoring needs no shuffle.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_set,
    size,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.arrays import (
    Words,
    lengths_to_offsets,
    slice_text_batches,
    expand_run_lengths,
)
from tillcast.llm.documents import skew_join, doc_id_as_long, valid_utf8_text
from tillcast.llm.ordinal import OrdinalRegression, SparseRows
from tillcast.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

STEM_BYTES = (4, 6)
# The stride is half this length, so any span up to that half is fully contained in one passage.
PASSAGE_WORDS = 200
# Reference length for normalization: in a text of this many words, each occurrence has weight 1.
TYPICAL_WORDS = 150
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83

_SLICE_BYTES = 2 << 20
# A training matrix with more entries stays on the executors. The model is the same either way.
_COLLECTED_ENTRIES = 4 << 20
# Gradients are summed on the executors in chunks of this many values.
_CHUNK_VALUES = 1 << 14
_PREDICTION_SCHEMA = "severity double, grade int, toxic_probability double"


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word or stem occurrence."""
    words = Words.of(texts)
    hashes = [words.hashes(), *map(words.stem_hashes, STEM_BYTES)]
    return np.tile(expand_run_lengths(words.counts)[0], len(hashes)), np.concatenate(
        hashes
    ).view(np.int64)


@dataclass(frozen=True)
class _Occurrences:
    """Occurrences of the selected features in a batch of texts.

    Each has a text index (``row``), a word position (``place``) and a feature index (``cue``).
    ``words`` holds the word count of each text.
    """

    row: np.ndarray
    place: np.ndarray
    cue: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, selected_features: np.ndarray) -> "_Occurrences":
        rows, features = _hash_features(texts)
        feature_ids = (
            pc.index_in(features, pa.array(selected_features)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(feature_ids >= 0)
        features_per_word = 1 + len(STEM_BYTES)
        word_counts = np.bincount(rows, minlength=len(texts)) // features_per_word
        positions = (
            matches % max(word_counts.sum(), 1)
            - lengths_to_offsets(word_counts)[rows[matches]]
        )
        return cls(rows[matches], positions, feature_ids[matches], word_counts)

    def matrix(self, n_features: int) -> SparseRows:
        """Return ``log(1 + count)`` per text and feature, down-weighting counts in long texts."""
        cells, counts = np.unique(self.row * n_features + self.cue, return_counts=True)
        rows, columns = np.divmod(cells, n_features)
        values = np.log1p(counts * np.sqrt(2 / (1 + self.words[rows] / TYPICAL_WORDS)))
        return SparseRows(rows, columns, values, (len(self.words), n_features))

    def in_passages(self) -> tuple["_Occurrences", np.ndarray]:
        """Return the occurrences per passage of the longer texts, and each passage's text index."""
        stride = PASSAGE_WORDS // 2
        n_passages = np.where(self.words > PASSAGE_WORDS, (self.words - 1) // stride, 0)
        passage = self.place // stride - np.array([[0], [1]])
        row, feature, position = np.broadcast_arrays(
            self.row, self.cue, self.place - passage * stride
        )
        in_bounds = (passage >= 0) & (passage < n_passages[row])
        text_ids = expand_run_lengths(n_passages)[0]
        passage_rows = lengths_to_offsets(n_passages)[row] + passage
        word_counts = np.full(len(text_ids), PASSAGE_WORDS)
        return (
            _Occurrences(
                passage_rows[in_bounds],
                position[in_bounds],
                feature[in_bounds],
                word_counts,
            ),
            text_ids,
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequency per batch slice."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        rows, features = _hash_features(batch["text"])
        table = pa.table({"feature": features, "row": rows})
        distinct_pairs = table.group_by(
            ["feature", "row"], use_threads=False
        ).aggregate([])
        distinct_pairs = distinct_pairs.append_column(
            "toxic", batch["toxic"].take(distinct_pairs["row"].to_numpy())
        )
        grouped = distinct_pairs.group_by("feature", use_threads=False)
        yield from grouped.aggregate([("row", "count"), ("toxic", "sum")]).to_batches()


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select every feature whose toxicity rate is significantly above the base rate, by G-test.

    Near-duplicates of one toxic text give its ordinary words a higher G statistic than any insult,
    so the statistic can't be used to rank features. Weighting them is left to the regression.
    """
    labelled = examples.select("text", (col("grade") > 0).cast("long").alias("toxic"))
    (base_rate,) = labelled.agg(avg("toxic")).first()
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    partial_counts = labelled.mapInArrow(
        _count_features, "feature long, row_count long, toxic_sum long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("row_count").alias("texts"), F.sum("toxic_sum").alias("toxic")
    )
    n_texts, n_toxic = col("texts"), col("toxic")

    def g_test_term(observed: Column, rate: float) -> Column:
        return zeroifnull(2 * observed * F.log(observed / (n_texts * rate)))

    g_statistic = g_test_term(n_toxic, base_rate) + g_test_term(
        n_texts - n_toxic, 1 - base_rate
    )
    significant = counts.filter(
        (n_toxic > n_texts * base_rate) & (g_statistic >= MIN_EVIDENCE)
    )
    return np.sort(significant.select("feature").toArrow()["feature"].to_numpy())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, grade: str, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of distinct ``text`` values with their highest ``grade``."""
    doc_grades = labels.select(
        doc_id_as_long(), col(grade).cast("int").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    texts = docs.select(doc_id_as_long(), valid_utf8_text()).withColumn(
        "draw", xxhash64("text")
    )
    labelled = skew_join(staged(texts.drop("text")), doc_grades, "doc_id")
    deduplicated = labelled.groupBy("draw").agg(F.max("grade").alias("grade"))
    sample = broadcast(staged(deduplicated.orderBy("draw").limit(max_examples)))
    return staged(texts.join(sample, "draw").select("text", "grade").distinct())


def _build_training_set(
    examples: DataFrame, selected_features: np.ndarray
) -> DataFrame:
    """Return each example's grade and sparse feature vector."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            matrix = _Occurrences.of(batch["text"], selected_features).matrix(
                len(selected_features)
            )
            offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, x)
                for x in (matrix.columns, matrix.values)
            ]
            names = ["order", "grade", "columns", "values"]
            yield pa.record_batch([batch["order"], batch["grade"], *list_arrays], names)

    schema = "order long, grade int, columns array<long>, values array<double>"
    return materialize(
        examples.withColumn("order", xxhash64("text")).mapInArrow(vectorize, schema)
    )


def _decode_training_batch(
    batch: pa.Table | pa.RecordBatch, n_features: int, grades: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return training rows as a sparse matrix, and the index of each row's grade in ``grades``."""
    rows, _ = expand_run_lengths(pc.list_value_length(batch["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("columns", "values")
    )
    ranks = np.searchsorted(grades, batch["grade"].to_numpy())
    return SparseRows(rows, columns, values, (len(batch), n_features)), ranks


def _total_loss(
    training: DataFrame, grades: np.ndarray, model: OrdinalRegression
) -> np.ndarray:
    """Sum the loss and gradient over the training set. Only the total is collected to the driver."""
    n_features = len(model.weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + n_features + len(model.thresholds))
        for batch in batches:
            total += model.misfit(*_decode_training_batch(batch, n_features, grades))
        for start in range(0, len(total), _CHUNK_VALUES):
            yield pa.record_batch(
                {"start": [start], "sums": [total[start:][:_CHUNK_VALUES]]}
            )

    def sum_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"start": batch["start"][:1], "sums": [total]})

    schema = "start long, sums array<double>"
    chunk_sums = (
        training.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_chunk, schema)
    )
    return pc.list_flatten(chunk_sums.toArrow().sort_by("start")["sums"]).to_numpy()


def _fit_ordinal_regression(
    training: DataFrame, n_features: int, l1: float
) -> tuple[np.ndarray, OrdinalRegression]:
    """Return the distinct training grades in ascending order, and the regression fitted to them."""
    n_entries, distinct_grades = training.agg(
        F.sum(size("columns")), collect_set("grade")
    ).first()
    grades = np.array(sorted(distinct_grades) or [0], np.int32)
    if len(grades) < 2:
        log.warning(
            "The labelled texts have no two grades, so every text gets grade %d",
            grades[0],
        )
    if (n_entries or 0) <= _COLLECTED_ENTRIES:
        features, ranks = _decode_training_batch(
            training.toArrow().sort_by("order"), n_features, grades
        )
        return grades, OrdinalRegression.fit(features, ranks, l1)
    loss_fn = partial(_total_loss, training, grades)
    return grades, OrdinalRegression.descend(loss_fn, n_features, len(grades) - 1, l1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted regression with its selected feature hashes (``cues``) and ascending ``grades``."""

    cues: np.ndarray
    grades: np.ndarray
    regression: OrdinalRegression

    def _grade_slice(self, texts: pa.Array) -> pa.StructArray:
        occurrences = _Occurrences.of(texts, self.cues)
        passages, text_ids = occurrences.in_passages()
        exceedance = self.regression.exceedance(occurrences.matrix(len(self.cues)))
        np.maximum.at(
            exceedance,
            text_ids,
            self.regression.exceedance(passages.matrix(len(self.cues))),
        )
        probabilities = -np.diff(exceedance, prepend=1, append=0)
        columns = {
            "severity": probabilities @ self.grades,
            "grade": self.grades[(exceedance >= 0.5).sum(axis=1)],
            "toxic_probability": probabilities @ (self.grades > 0),
        }
        return pa.record_batch(columns).to_struct_array()

    def grading(self) -> Column:
        """Return a struct of predictions for the ``text`` column. See ``score`` for the fields."""

        @arrow_udf(_PREDICTION_SCHEMA)
        def grade_texts(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            return pa.concat_arrays(
                [self._grade_slice(batch["text"]) for batch in batches]
            )

        return grade_texts(valid_utf8_text())

    def score(self, docs: DataFrame, max_probability: float = 0.5) -> DataFrame:
        """Score each row by the maximum over its full text and its 200-word passages.

        Abuse therefore counts the same however much non-toxic text surrounds it. A null or empty
        text is scored like any other text with none of the selected features.

        Returns ``doc_id``, ``severity`` (the expected grade), ``grade`` (the median grade),
        ``toxic_probability`` (of a grade above 0) and ``toxic`` (whether that probability exceeds
        ``max_probability``).
        """
        predictions = docs.select(doc_id_as_long(), self.grading().alias("figures"))
        is_toxic = col("figures.toxic_probability") > max_probability
        return predictions.select("doc_id", "figures.*", is_toxic.alias("toxic"))

    def drop_toxic(self, docs: DataFrame, max_probability: float = 0.5) -> DataFrame:
        """Return the rows that ``score`` doesn't flag as toxic, including duplicates."""
        return docs.filter(self.grading()["toxic_probability"] <= max_probability)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_examples: int = 30_000,
    l1: float = 0.1,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` distinct texts whose documents appear in ``labels``.

    The ``grade`` column holds 0 for a non-toxic text and any positive integer for a toxic one.
    Labels with a null id or grade, or without a matching document, are ignored and don't count
    towards the limit. If an id or text has several labels, the highest is used. With no usable
    labels, every text gets grade 0.
    """
    examples = _sample_examples(docs, labels, grade, max_examples)
    selected_features = _select_features(examples)
    return ToxicityModel(
        selected_features,
        *_fit_ordinal_regression(
            _build_training_set(examples, selected_features), len(selected_features), l1
        ),
    )
