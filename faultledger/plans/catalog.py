"""Look up queries by name and load their reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from faultledger.plans import (
    feeders,
    layers,
    predictions,
    profiles,
    quality,
    reliability,
    revisions,
    scorecards,
    statistics,
    streams,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    layers,
    scorecards,
    profiles,
    quality,
    revisions,
    reliability,
    feeders,
    statistics,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to ``query``, or None if there is none.

    The statement reads views of the published tables and omits processing timestamps, which vary between runs.
    """
    sql_file = files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    return with_common_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs from ``common_terms.sql`` to a statement."""
    common_ctes = (files(__package__) / "common_terms.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{statement})"
