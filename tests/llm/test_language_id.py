"""Tests for the byte-level GRU: parity with a reference, gradients, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillcast.llm.gru import ByteTagger
from tillcast.llm.language_id import (
    CONTEXT_BYTES,
    STRETCH_BYTES,
    TrainingConfig,
    fit_language_identifier,
)
from tillcast.llm.queries import document_languages

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "far": ["да", "нет", "語"],
}
SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(steps=60, max_texts=60)


def generate_language_text(language, num_words, seed=0):
    return generate_text(num_words, seed, LANGUAGES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["up"] * 300 + ["down", "far"] * 8
    rows = [
        (n, generate_language_text(lang, 150, n), lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [(1, "12", "digits"), *[(*row, None) for row in EDGE_CASE_ROWS]]
    return documents(spark, rows + invalid_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_identifier(labelled, FAST_TRAINING_CONFIG)


def reference_hidden_states(network, direction, data):
    """Yield one direction's hidden state after each byte, using the GRU equations directly."""

    def softsign(x):
        return x / (0.5 + abs(x))

    state = np.zeros(network.recurrent.shape[-1])
    for byte in data:
        input_proj, hidden_proj = network.table[direction, :, byte], [
            state @ w for w in network.recurrent[direction]
        ]
        update, reset = (
            (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2 for gate in (0, 1)
        )
        state = update * state + (1 - update) * softsign(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def reference_probabilities(network, data, chunk_size):
    """Return the mean class probabilities over a text, computed byte by byte without padding."""
    byte_probs = []
    for start in range(0, len(data), chunk_size):
        left_context = min(start, CONTEXT_BYTES)
        window = data[start - left_context : start + chunk_size + CONTEXT_BYTES]
        backward_states = reversed(
            list(reference_hidden_states(network, 1, window[::-1]))
        )
        state_pairs = list(
            zip(
                reference_hidden_states(network, 0, window),
                backward_states,
                strict=True,
            )
        )
        for forward, backward in state_pairs[left_context : left_context + chunk_size]:
            exp_logits = np.exp(
                network.output[0] @ forward
                + network.output[1] @ backward
                + network.bias[:, 0]
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    assert len(byte_probs) == len(data)
    return np.mean(byte_probs, axis=0)


def test_predictions_match_reference_implementation(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, 9, n) for n, lang in enumerate([*LANGUAGES] * 7)
    )
    boundary_lengths = [
        chunks * STRETCH_BYTES + offset
        for chunks in (1, 2)
        for offset in (-1, 0, 1, CONTEXT_BYTES)
    ]
    texts = [
        mixed_text,
        "a",
        *(generate_language_text("down", 200)[:length] for length in boundary_lengths),
    ]
    rows = [
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") < 5000),
        *enumerate(texts),
    ]

    def reference_predict(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0
        pooled = reference_probabilities(model.network, text.encode(), STRETCH_BYTES)
        return model.languages[pooled.argmax()], float(pooled.max())

    expected = [(doc_id, *reference_predict(text)) for doc_id, text in rows]
    assert_rows_equal(model.predict(documents(spark, rows)), expected, tolerance=1e-4)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteTagger.untrained(3, 4, rng, np.float64)
    sequences = rng.integers(0, 5, (7, 2), np.uint8)
    targets = rng.integers(-1, 3, (7, 2))

    def compute_loss():
        target_probs = np.take_along_axis(
            network.probabilities(sequences), targets[None], axis=0
        )[0]
        return -np.log(target_probs[targets >= 0]).sum()

    for weights, gradient in zip(
        network.parameters(), network.gradients(sequences, targets)
    ):
        perturbation = rng.normal(size=weights.shape) * 1e-6
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights += perturbation


def test_learns_rare_languages_and_byte_order(spark, model):
    assert model.languages == ("down", "far", "up")
    languages = list(LANGUAGES) * 5
    docs = documents(
        spark,
        [(n, generate_language_text(lang, 8, -n)) for n, lang in enumerate(languages)],
    )
    rows = model.predict(docs).collect()
    assert [row.lang_pred for row in sorted(rows)] == languages
    assert 0.8 < min(row.score for row in rows) and max(row.score for row in rows) <= 1


def test_heavy_duplication_does_not_drop_languages(spark):
    rare_rows = [(n, generate_language_text("up", 30, n), "up") for n in range(300)]
    base_df = documents(
        spark,
        [(n, generate_language_text("far", 30, n), "far") for n in range(10)],
        SCHEMA,
    )
    duplicates_df = base_df.withColumn("doc_id", explode(sequence(lit(1), lit(20_000))))
    fitted = fit_language_identifier(
        duplicates_df.unionByName(documents(spark, rare_rows, SCHEMA)),
        TrainingConfig(steps=60),
    )
    held_out = pa.array(
        [generate_language_text(lang, 8, "unseen") for lang in fitted.languages]
    )
    assert fitted.languages == ("far", "up")
    assert fitted.pooled_probabilities(held_out).argmax(axis=1).tolist() == [0, 1]


def test_training_samples_all_parts_of_long_text(spark):
    # Each synthetic language has one document, with a different alphabet in each part.
    alphabets = {"one": ["ab", "cd", "ef", "gh"], "two": ["mn", "op", "qr", "st"]}
    rows = [
        (1, " ".join(generate_text(2000, 0, part) for part in alphabets[lang]), lang)
        for lang in alphabets
    ]
    fitted = fit_language_identifier(
        documents(spark, rows, SCHEMA), FAST_TRAINING_CONFIG
    )
    held_out = pa.array(
        [generate_text(9, 1, part) for parts in alphabets.values() for part in parts]
    )
    assert fitted.pooled_probabilities(held_out)[:, 0] == pytest.approx(
        [1] * 4 + [0] * 4, abs=0.1
    )


def test_padding_does_not_affect_probabilities(model):
    unpadded = np.frombuffer(b"abcfed", np.uint8)[:, None]
    pooled = model.network.probabilities(unpadded).mean(axis=(1, 2))
    assert model.pooled_probabilities(pa.array(["abcfed"]))[0] == pytest.approx(
        pooled, abs=1e-5
    )


def test_pooling_covers_all_bytes_of_long_text(model):
    mixed_text = f"{generate_language_text('up', 10_000)} {generate_language_text('down', 30_000)}"
    batch_probs = model.pooled_probabilities(pa.array(["abc", mixed_text, "", "ihg"]))
    assert batch_probs[1] == pytest.approx([0.75, 0, 0.25], abs=0.03)
    assert batch_probs[3] == pytest.approx(
        model.pooled_probabilities(pa.array(["ihg"]))[0], abs=1e-5
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.predict(documents(spark, EDGE_CASE_ROWS)).collect()
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert len(rows) == len(EDGE_CASE_ROWS) and len(undetermined) == 5
    assert set(undetermined) == {(doc_id, 0) for doc_id in (900, 901, 902, 903, None)}


def test_training_does_not_depend_on_ids_or_partitions(labelled, model):
    retrained = fit_language_identifier(
        labelled.drop("doc_id").repartition(5), FAST_TRAINING_CONFIG
    )
    assert all(
        map(np.array_equal, retrained.network.parameters(), model.network.parameters())
    )


def test_held_out_accuracy_on_realistic_corpus(spark, corpus_dir):
    true_labels = dict(query_duckdb(corpus_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
