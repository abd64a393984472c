"""Fixtures that provide data directories for the text corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS

TEXT_TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="session")
def corpus_dir(retail_dir: str) -> str:
    """Return the directory of a realistic corpus with labels, a benchmark and web pages."""
    return retail_dir


@pytest.fixture(scope="session")
def large_corpus_dir(corpus_dir: str) -> str:
    """Return the directory of a 10x larger corpus with enough labels to train a model."""
    return str(Path(corpus_dir).with_name("sf0.1"))


@pytest.fixture(scope="session", params=[0, 2], ids=["no rows", "only nulls"])
def hollow_dir(
    request, corpus_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Return a directory of empty or all-null corpus tables with ``CONFLICTING_COLUMNS`` added."""
    output_dir = tmp_path_factory.mktemp("hollow")
    for name in TEXT_TABLES:
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        types = dict(zip(schema.names, schema.types)) | dict.fromkeys(
            CONFLICTING_COLUMNS, pa.string()
        )
        columns = {
            column: pa.nulls(request.param, dtype) for column, dtype in types.items()
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir
