"""Factories for outage test records. All companies, identifiers and notes in the tests are fictional."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faultledger.operators.cleaning import clean_outages
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.sources import schemas
from faultledger.sources.datasets import conform, create_small_dataframe

Record = dict[str, Any]

TABLE_SCHEMAS = {
    "interruptions": schemas.INTERRUPTIONS_SCHEMA,
    "interruption_loads": schemas.LOADS_SCHEMA,
    "disclosures": schemas.DISCLOSURES_SCHEMA,
    "cause_aliases": schemas.VOCABULARY_SCHEMA,
    "alias_edits": schemas.EDITS_SCHEMA,
    "interruption_filings": schemas.FILINGS_SCHEMA,
    "reliability_limits": schemas.LIMITS_SCHEMA,
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(
    start: str | datetime | None = "2024-06-01",
    minutes: float | None = 60,
    **changes: Any,
) -> Record:
    """Build a default unplanned outage for company Alpha, feeder 1, with ``changes`` as field overrides."""
    start_time = utc(start) if isinstance(start, str) else start
    return {
        "edb": "Alpha",
        "disc_yr": 2025,
        "interruption_identifier": changes.pop("identifier", "a1"),
        "start_datetime": start_time,
        "end_datetime": (
            None
            if start_time is None or minutes is None
            else start_time + timedelta(minutes=minutes)
        ),
        "planned_or_unplanned": changes.pop("label", "Unplanned"),
        "cause": "Trees",
        "saidi_value": changes.pop("saidi", 1.0),
        "saifi_value": changes.pop("saifi", 0.01),
        "subnetwork": None,
        "explanation": None,
        "feeder_id": 1,
        "customers_interrupted": changes.pop("customers", 10),
        **changes,
    }


def create_records_df(
    spark: SparkSession,
    rows: Iterable[Record],
    schema: str = schemas.INTERRUPTIONS_SCHEMA,
) -> DataFrame:
    return conform(create_small_dataframe(spark, list(rows), schema))


def create_outages_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of cleaned outages, categorised with the built-in vocabulary."""
    return clean_outages(create_records_df(spark, rows), standard_vocabulary(spark))


def write_parquet(
    path: Path, rows: Sequence[Record], schema: str = schemas.INTERRUPTIONS_SCHEMA
) -> str:
    """Write the rows to a single Parquet file, as the upstream publisher would."""
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)
    return str(path)


def publish(data_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write every source table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
