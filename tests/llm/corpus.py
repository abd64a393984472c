"""Helpers for building small test corpora. All text, including malformed bytes, is synthetic."""

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu pra sté tor ul ven wyx zö".split()

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"document row digest words size node spans score kept shard start copy first_word".split(),
    *"batch draw term counts runs group a.b".split(),
]


def generate_text(
    words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of ``words`` synthetic words, deterministic for a given seed."""
    rng = Random(str(seed))
    word_syllables = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{mark}x{position}"
    return " ".join(words)


def family(seed: str, num_variants: int, words: int = 150) -> list[str]:
    """Generate variants of a base text, each with one to three words replaced.

    The base text is not included, and only some pairs of variants are near-duplicates.
    """
    rng = Random(seed)
    base_text = generate_text(words, seed)
    return [
        replace_words(
            base_text, *rng.sample(range(words), rng.randint(1, 3)), mark=n % 3
        )
        for n in range(num_variants)
    ]


def chain(length: int) -> list[str]:
    """Generate a sequence in which adjacent texts are near-duplicates but distant ones are not."""
    return [
        replace_words(generate_text(200, "chain"), *range(0, 12 * n, 6))
        for n in range(length)
    ]


def generate_templated_pages(
    num_pages: int, words: int = 800, slots: int = 25
) -> list[str]:
    """Generate pages from a shared template.

    Each slot takes one of three values at random, so few pages are near-duplicates.
    """
    rng = Random(num_pages)
    template = generate_text(words, "template").split(" ")
    is_slot = set(range(words // slots // 2, words, words // slots)).__contains__
    return [
        " ".join(
            f"{w}{rng.choice('xyz')}" if is_slot(n) else w
            for n, w in enumerate(template)
        )
        for _ in range(num_pages)
    ]


def merge_linked_groups(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "?!… 12 😀\x00"),
    (904, generate_text(60, "repeated row")),
    (904, generate_text(60, "repeated row")),
    (905, generate_text(50, "one id")),
    (905, generate_text(50, "two texts")),
    (None, generate_text(40, "no id")),
    (None, generate_text(40, "no id either")),
    (None, None),
    (-(2**63), generate_text(40_000, "very long")),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    ).checkpoint()


def assert_filtered_rows(
    actual: DataFrame, docs: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter preserved the input columns and kept exactly these (ID, text) rows."""
    rows = actual.collect()
    assert actual.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
