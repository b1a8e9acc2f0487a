"""Generate a small synthetic dataset with deliberate data quality issues and edge cases.

Values are sampled from short lists and timestamps from a coarse grid, so duplicate values, rounding ties, adjacent
outages and boundary gaps are common. The data is skewed, with a third of the rows on one feeder, and any column
can be null.
"""

import math
from datetime import timedelta
from random import Random

from tests.support.records import Record, utc

COMPANIES = (
    "Brindlemere Lines",
    "Alpha",
    "alpha",
    "Alpha ",
    "Éclair",
    "\U0001d504 Power",
    "Ａ Power",
    "",
)
LABELS = (
    ("Unplanned",) * 6
    + ("Planned",) * 3
    + ("UNPLANNED", "planned", "Unplanned ", "", "Fault")
)
CAUSES = (
    *(
        "Trees",
        " trees\t",
        "\u00a0TREES\u2003",
        "trèes",
        "tres",
        "tr ees",
        "t\U0001f333ees",
    ),
    *(
        "Météo",
        "MÉTÉO\r\n",
        "meteo",
        "storm",
        "stork",
        "Other",
        "works",
        "bird",
        "",
        "  ",
        "see notes",
    ),
)
NOTES = ("limb on line", "gale", 'said "no fault"\nfound', "", "42", "café pole " * 400)
AMOUNTS = (0.005, 0.01, 0.1, 0.125, 1.005, 2.675, 7.5, 0.0, -0.0, -0.25, math.nan)
ANCHOR_DATES = (
    "2022-04-01",
    "2023-06-30",
    "2024-02-29",
    "2024-04-01",
    "2024-09-29",
    "2025-01-01",
    "2025-04-01",
)
OFFSET_UNITS = tuple(
    timedelta(minutes=minutes) for minutes in (1, 2, 30, 360, 1440, 10_080, 43_200)
)
DURATIONS = (
    *(
        timedelta(minutes=minutes)
        for minutes in (30, 30, 32, 60, 60, 61, 180, 360, 1440, 10_000, 10_001)
    ),
    *(
        timedelta(seconds=seconds)
        for seconds in (-600, -0.1, 0, 0.2, 0.3, 0.300001, 0.9, 1.5, 1801)
    ),
)
DOWNLOAD_TIMESTAMPS = (
    "2026-03-02 23:59:59.999999",
    "2026-03-03",
    "2026-06-09 01:00",
    "2026-06-09 13:00",
    "2026-07-01",
)
MEASURES = (
    "customers",
    "CUSTOMERS",
    "line_km",
    "line_km ",
    "asset_age_years",
    "vegetation_spend",
    "renewal_spend",
)

VOCABULARY = {
    "trees": "Vegetation",
    "météo": "Adverse Weather",
    "storm": "Adverse Weather",
    "store": "Human Error",
    "bird": "Wildlife",
    "works": "Planned",
    "other": "Unknown",
}
VOCABULARY_EDITS = (
    ("Stork ", "Wildlife", "2026-06-10"),
    ("stork", "Adverse Weather", "2026-06-10"),
    ("STORK", None, "2026-06-10"),
    ("bird", "Vegetation", None),
    ("bird", None, "2026-06-01"),
    ("tres", "Vegetation", None),
    ("tres", None, None),
    ("works", "Maintenance", "2026-06-02"),
    (None, "Wildlife", "2026-06-30"),
)


def generate_messy_tables(seed: int = 1, size: int = 1500) -> dict[str, list[Record]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    tables = {
        "interruptions": generate_messy_records(rng, size),
        "interruption_loads": _generate_loads(rng, size // 8),
        "disclosures": [_generate_disclosure(rng) for _ in range(size // 2)],
        "cause_aliases": [
            {"alias": alias, "category": category}
            for alias, category in VOCABULARY.items()
        ],
        "alias_edits": [
            {"alias": alias, "category": category, "edited_at": day and utc(day)}
            for alias, category, day in VOCABULARY_EDITS
        ],
    }
    tables["interruption_filings"] = [
        _generate_receipt(rng, row)
        for row in rng.choices(tables["interruptions"], k=2000)
    ]
    tables["reliability_limits"] = [_limit(rng) for _ in range(40)]
    return tables


def generate_messy_records(rng: Random, size: int) -> list[Record]:
    """Generate outage records with exact duplicates, NaN-for-null duplicates and copies that differ in one column."""
    rows = [_generate_record(rng) for _ in range(size)]
    rows += rng.choices(rows, k=size // 10) + [rows[0]] * (size // 10)
    rows += [
        {**row, "saidi_value": math.nan} for row in rows if row["saidi_value"] is None
    ]
    rows += [
        {**row, "customers_interrupted": 77} for row in rng.choices(rows, k=size // 30)
    ]
    rng.shuffle(rows)
    return rows


def _generate_record(rng: Random) -> Record:
    is_hot_key = rng.random() < 1 / 3
    start = utc(rng.choice(ANCHOR_DATES)) + rng.randint(-3, 3) * rng.choice(
        OFFSET_UNITS
    )
    start += timedelta(microseconds=rng.choice((0, 0, 0, 0, 1, -1)))
    duration = timedelta(days=400) if rng.random() < 0.002 else rng.choice(DURATIONS)
    return _inject_nulls(
        rng,
        edb=COMPANIES[0] if is_hot_key else rng.choice(COMPANIES),
        disc_yr=rng.choice((2023, 2024, 2025, 2026)),
        interruption_identifier=rng.choice(
            ("TBA", "", *(f"id{rng.randrange(900)}" for _ in range(30)))
        ),
        start_datetime=start,
        end_datetime=start + duration,
        planned_or_unplanned=rng.choice(LABELS),
        cause=rng.choice(CAUSES),
        saidi_value=rng.choice(AMOUNTS),
        saifi_value=rng.choice(AMOUNTS),
        subnetwork=rng.choice(("North", "north", "South", "")),
        explanation=rng.choice(NOTES),
        feeder_id=0 if is_hot_key else rng.choice((0, 1, 2, -3, 2**40)),
        customers_interrupted=rng.choice((0, 1, 40, -5, 2**31 - 1)),
    )


def _generate_loads(rng: Random, size: int) -> list[Record]:
    """Generate successive loads in which records are inserted, deleted, updated and reverted."""
    base_rows = generate_messy_records(rng, size)
    return [
        {
            **row,
            "ingested_at": utc(ingested_at),
            **({"cause": "corrected"} if rng.random() < 0.03 else {}),
        }
        for ingested_at in DOWNLOAD_TIMESTAMPS
        for row in base_rows
        if rng.random() < 0.9
        and not (ingested_at == DOWNLOAD_TIMESTAMPS[-1] and row["edb"] == "Alpha")
    ]


def _generate_disclosure(rng: Random) -> Record:
    return _inject_nulls(
        rng,
        edb=rng.choice((*COMPANIES[:4], "Quiet Networks")),
        disc_yr=rng.choice((2022, 2024, 2025)),
        feeder_id=rng.choice((0, 1, 2, 9)),
        measure_name=rng.choice(MEASURES),
        amount=rng.choice(AMOUNTS) * 100,
        unit="count",
        submitted_at=utc(rng.choice(ANCHOR_DATES[-3:])),
        remark=None,
    )


def _generate_receipt(rng: Random, outage: Record) -> Record:
    delay = rng.choice((0, 1, 1, 7, 45, 400, -1)) * rng.choice(
        (timedelta(days=1), timedelta(microseconds=1))
    )
    return {
        **outage,
        **_inject_nulls(
            rng, filed_at=(outage["start_datetime"] or utc("1970-01-01")) + delay
        ),
    }


def _limit(rng: Random) -> Record:
    limits = {
        f"{metric}_limit": rng.choice((0.0, 3.5, 1e6, math.nan))
        for metric in ("saidi", "saifi")
    }
    return _inject_nulls(
        rng, edb=rng.choice(COMPANIES), reporting_year=rng.randint(2023, 2026), **limits
    )


def _inject_nulls(rng: Random, **values: object) -> Record:
    return {
        name: None if rng.random() < 0.04 else value for name, value in values.items()
    }
