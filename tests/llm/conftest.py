"""Small corpus fixtures for the LLM tests."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def docs_of(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames, with any extra columns set to "own"."""

    def create_docs(rows, *extra_columns):
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["own"] * len(rows), pa.string())
                for name in extra_columns
            },
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    return create_docs


@pytest.fixture(scope="session")
def supplied(data_folder):
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def supplied_sql(supplied):
    """Return a function that runs DuckDB SQL against the smallest supplied corpus."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{supplied}/{name}.parquet").create(name)
    return lambda sql: connection.sql(sql).fetchall()
