"""Corpus fixtures: the smallest sample tables with edge-case rows added, and empty tables with the same schemas."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_tables(samples) -> dict[str, pa.Table]:
    tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        for name in EDGE_CASE_ROWS
    }
    return {
        name: pa.Table.from_pylist(
            table.to_pylist() + EDGE_CASE_ROWS[name], table.schema
        )
        for name, table in tables.items()
    }


@pytest.fixture(scope="session")
def corpus(corpus_tables) -> dict[str, list[dict]]:
    return {name: table.to_pylist() for name, table in corpus_tables.items()}


@pytest.fixture(scope="session")
def corpus_dir(corpus_tables, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("corpus")
    for name, table in corpus_tables.items():
        pq.write_table(table, tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(corpus_tables, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("empty")
    for name, table in corpus_tables.items():
        pq.write_table(table.slice(0, 0), tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture
def corpus_database(corpus_tables):
    with duckdb.connect() as connection:
        for name, table in corpus_tables.items():
            connection.register(name, table)
        yield connection
