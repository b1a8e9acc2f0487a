"""Resumable daily pipeline from the published source files to the gold layer."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from faultledger.functions.periods import Period
from faultledger.jobs.gold import build_gold, is_gold_current
from faultledger.jobs.ingest import ingest, is_ingested, raise_on_failure
from faultledger.jobs.silver import build_silver, find_pending_days
from faultledger.operators.gold import REPORTING_PERIOD
from faultledger.session import run_concurrently
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.lake import INTERRUPTIONS, Lake

LAYERS = ("bronze", "silver", "gold")


def refresh_lake(
    lake: Lake,
    sources: Mapping[str, str],
    day: date,
    vocabulary: DataFrame | None = None,
    period: Period = REPORTING_PERIOD,
    through: str = "gold",
) -> None:
    """Build the layers for ``day`` in order, up to and including ``through``, each from the stored upstream layer.

    A table is skipped if it is complete and its inputs, including the source files and the ``vocabulary``, are
    unchanged. If a dataset fails to ingest, the tables that do not depend on it are still built
    before ``IngestError`` is raised.
    """
    target_layers = LAYERS[: LAYERS.index(through) + 1]
    pending_sources = {
        name: uri
        for name, uri in sources.items()
        if not is_ingested(lake.bronze(name).snapshot(day), uri)
    }
    outcomes = ingest(lake, pending_sources, day)
    if not lake.bronze().snapshot(day).is_finished():
        raise_on_failure(outcomes)
    if "silver" in target_layers and find_pending_days(lake, vocabulary, among=[day]):
        build_silver(lake, day, vocabulary)
    if "gold" in target_layers and not is_gold_current(lake, day, period):
        build_gold(lake, day, period)
    raise_on_failure(outcomes)


def count_stored_rows(lake: Lake, datasets: Iterable[str], day: date) -> DataFrame:
    """Read back every table of a completed refresh and return its row count."""
    tables = {
        **{
            f"bronze_{name}": lake.bronze(name).snapshot(day).read()
            for name in datasets
        },
        f"silver_{INTERRUPTIONS}": lake.silver().snapshot(day).read(),
        **lake.gold().read(),
    }
    counts = run_concurrently(
        lake.spark,
        lambda name: {"table_name": name, "row_count": tables[name].count()},
        tables,
    )
    return create_small_dataframe(
        lake.spark, counts, "table_name string, row_count bigint"
    )
