"""Preconfigured entry points for every job and report, each taking ``(spark, folder)``.

``folder`` is a read-only directory holding the ledger and its feeds as Parquet tables. Queries use
the fixed dates in :mod:`duebook.queries.setting`, so they are reproducible. Those that write use a
new directory under ``spark.checkpoint.dir`` and read their result back from it.
"""

from __future__ import annotations

from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Load the equivalent DuckDB SQL over the same tables, used to verify a query's result.

    The first line of ``sql/<name>.sql`` lists its dependencies in ``sql/shared``. Their CTEs start
    the ``WITH`` clause, which the query's own file continues.
    """
    sql_dir = files(__name__) / "sql"
    header, _, query = (sql_dir / f"{name}.sql").read_text("utf-8").partition("\n")
    deps = header.removeprefix("-- uses:").split()
    shared_ctes = (
        (sql_dir / "shared" / f"{dep}.sql").read_text("utf-8").rstrip() for dep in deps
    )
    return "WITH RECURSIVE\n" + ",\n".join(shared_ctes) + "\n" + query
