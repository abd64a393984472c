"""Language identification with a byte-level recurrent network.

The network classifies every byte, and document probabilities are mean-pooled over all bytes. Texts
are split into overlapping fixed-length chunks, so chunks from many texts can be batched and memory
use is independent of text length. The hidden state is reset for each chunk, which also keeps one
language from carrying over in mixed-language text. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tillcast.llm.arrays import byte_view, slice_text_batches, expand_run_lengths
from tillcast.llm.documents import doc_id_as_long, text_or_empty
from tillcast.llm.gru import PADDING, ByteTagger
from tillcast.llm.optimizer import Adam
from tillcast.operators.ranking import add_row_number
from tillcast.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Bytes classified per chunk, and additional context bytes read on each side.
STRETCH_BYTES, CONTEXT_BYTES = 232, 12

_LETTER_PATTERN = r"\p{L}"
_BATCH_SEQUENCES = 512
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on ``steps`` batches of windows from at most ``max_texts`` texts."""

    max_texts: int = 4000
    hidden: int = 16
    steps: int = 250
    batch: int = 64
    window_bytes: int = 48
    rate: float = 0.03
    seed: int = 0


def _gather_padded_bytes(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded bytes at ``positions`` of each indexed text, and an in-bounds mask."""
    positions = positions + offsets[text_idx]
    mask = (positions >= offsets[text_idx]) & (positions < offsets[text_idx + 1])
    return np.where(mask, data.take(positions, mode="clip"), PADDING), mask


def _sample_texts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct texts, each with a seeded hash (``draw``) and a window count (``windows``).

    Sampling is round-robin by language, so each language contributes an equal share, or all of its
    texts if it has fewer, regardless of its row count.
    """
    is_usable = col("lang").isNotNull() & text_or_empty().rlike(_LETTER_PATTERN)
    text_hash = xxhash64(lit(config.seed), text_or_empty()).alias("draw")
    labelled = docs.filter(is_usable).select(
        col("lang").cast("string"), text_hash, text_or_empty()
    )
    ranked = add_row_number(
        staged(labelled.select("lang", "draw").distinct()), ["draw"], ["lang"]
    )
    num_languages = ranked.filter(col("place") == 1).count()
    if num_languages > min(MAX_LANGUAGES, config.max_texts):
        raise ValueError(
            f"lang has {num_languages} values, too many to learn from this sample"
        )

    texts_per_language = count("*").over(Window.partitionBy("lang"))
    num_windows = ceil(
        config.steps * config.batch / (max(num_languages, 1) * texts_per_language)
    )
    top_ranked = staged(ranked.orderBy("place", "lang").limit(config.max_texts))
    sampled = top_ranked.select("lang", "draw", num_windows.alias("windows"))
    return labelled.join(broadcast(sampled), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )


def _sample_windows(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample windows at random offsets. ``lead`` is the left padding for a negative offset."""
    width = config.window_bytes
    texts = _sample_texts(docs, config)
    numbered = texts.select(
        "lang",
        "draw",
        col("text").cast("binary"),
        explode(sequence(lit(1), "windows")).alias("number"),
    )
    num_offsets = greatest(length("text") - width, lit(0)) + 2 * CONTEXT_BYTES
    start = (pmod(xxhash64("draw", "number"), num_offsets) - CONTEXT_BYTES).cast("int")
    left_pad = greatest(-start, lit(0))
    window = substring("text", start + left_pad + 1, width - left_pad)
    windows = numbered.withColumns({"lead": left_pad, "text": window}).toArrow()
    return windows.sort_by([(name, "ascending") for name in ("lang", "draw", "number")])


def _train(windows: pa.Table, labels: np.ndarray, config: TrainingConfig) -> ByteTagger:
    """Train the network on random mini-batches, sampling each language with equal probability."""
    rng = np.random.default_rng(config.seed)
    class_counts = np.bincount(labels)
    network = ByteTagger.untrained(len(class_counts), config.hidden, rng)
    optimizer = Adam(network.parameters(), config.rate, config.steps)
    (data, offsets), left_pads = (
        byte_view(windows["text"].combine_chunks()),
        windows["lead"].to_numpy(),
    )
    for _ in range(config.steps):
        batch_idx = rng.choice(
            len(labels), config.batch, p=1 / (len(class_counts) * class_counts[labels])
        )
        positions = np.arange(config.window_bytes)[:, None] - left_pads[batch_idx]
        padded, mask = _gather_padded_bytes(data, offsets, batch_idx, positions)
        optimizer.step(network.gradients(padded, np.where(mask, labels[batch_idx], -1)))
    return network


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier: the sorted training languages and the trained network."""

    languages: tuple[str, ...]
    network: ByteTagger | None

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (0 if empty)."""
        data, offsets = byte_view(texts)
        lengths = np.diff(offsets)
        text_ids, chunk_ids = expand_run_lengths(-(-lengths // STRETCH_BYTES))
        timesteps = np.arange(-CONTEXT_BYTES, STRETCH_BYTES + CONTEXT_BYTES)[:, None]
        without_context = slice(CONTEXT_BYTES, -CONTEXT_BYTES)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_ids), _BATCH_SEQUENCES):
            text_idx = text_ids[start : start + _BATCH_SEQUENCES]
            chunk_idx = chunk_ids[start : start + _BATCH_SEQUENCES]
            chunks, mask = _gather_padded_bytes(
                data, offsets, text_idx, chunk_idx * STRETCH_BYTES + timesteps
            )
            byte_probs = (
                self.network.probabilities(chunks)[:, without_context]
                * mask[without_context]
            )
            np.add.at(sums, text_idx, byte_probs.sum(axis=1).T)
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

        Ties resolve to the first language in sort order. Texts that are null or contain no letters
        are labelled ``und`` with a score of 0.
        """
        if self.network is None:
            undetermined = lit(UNDETERMINED).alias("lang_pred")
            return docs.select(doc_id_as_long(), undetermined, lit(0.0).alias("score"))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([*self.languages, UNDETERMINED])
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                probs = self.pooled_probabilities(batch["text"])
                is_valid = batch["has_letter"].to_numpy(zero_copy_only=False)
                predictions = labels.take(
                    np.where(is_valid, probs.argmax(axis=1), len(self.languages))
                )
                scores = np.where(is_valid, probs.max(axis=1), 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": scores,
                    }
                )

        has_letter = text_or_empty().rlike(_LETTER_PATTERN).alias("has_letter")
        texts = docs.select(
            doc_id_as_long(), text_or_empty().cast("binary").alias("text"), has_letter
        )
        return texts.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )


def fit_language_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Fit a model on a bounded sample of rows with a non-null ``lang`` and a letter in ``text``.

    The sample depends only on the texts and languages, is deduplicated, and covers every language.
    If no rows qualify, the model has no languages and predicts ``und`` for every text.
    """
    sample = _sample_windows(docs, config)
    if not len(sample):
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = _train(sample, labels, config)
    return LanguageIdentifier(tuple(languages), network)
