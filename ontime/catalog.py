"""Registry of the built-in queries and their equivalent SQL statements."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ontime.jobs import queries as jobs
from ontime.ml import queries as ml
from ontime.plans import queries as plans
from ontime.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries that run on a data directory, keyed by name."""
    return {
        name: query
        for module in (jobs, plans, ml, streaming)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql(package: str, name: str) -> str:
    """The DuckDB statement ``sql/<name>.sql`` of a package such as ``ontime.plans``.

    It expects each table as a view under the table's name. A line ``-- include: <package> <name>``
    stands for the text of that file, so that statements can share common table expressions.
    """
    lines = (
        files(package)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return "\n".join(_expand_include(line) for line in lines)


def get_query_sql(query: Query) -> str | None:
    """Return the query's SQL statement, or ``None`` if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    name = query.__name__
    return (
        load_sql(package, name)
        if files(package).joinpath(f"sql/{name}.sql").is_file()
        else None
    )


def _expand_include(line: str) -> str:
    _, directive, target = line.partition("-- include: ")
    return load_sql(*target.split()) if directive else line
