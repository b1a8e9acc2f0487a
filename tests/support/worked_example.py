"""Sixteen synthetic records, each exercising one rule, with results that can be verified by hand."""

from tests.support.records import record

COLUMNS = ("edb", "identifier", "start", "minutes", "label", "cause", "saidi", "saifi")

ROWS = (
    ("Alpha", "a1", "2024-04-01 00:00", 60, "Unplanned", "Trees", 10.0, 0.1),
    ("Alpha", "a1", "2024-04-01 00:00", 60, "Unplanned", "Trees", 10.0, 0.1),
    ("Alpha", "a2", "2024-04-30 23:30", 30.5, "UNPLANNED", " Vegeatation\t", 5.5, 0.05),
    ("Alpha", "a3", "2025-03-31 23:59:59", 120, "Unplanned", None, 4.5, 0.05),
    (
        "Alpha",
        "a4",
        "2024-06-01 00:00",
        10_080,
        "Planned",
        "Planned Shutdown",
        35.0,
        0.01,
    ),
    ("Beta", "b1", "2024-03-31 23:00", 90, "Unplanned", "Lighting", 6.0, 0.2),
    ("Beta", None, "2024-04-10 00:00", 10, "Unplanned", "Wildlife - Bird", 4.0, 0.1),
    ("Beta", "b3", "2024-05-01 00:00", 0, "Unplanned", "Trees", 1.0, 0.01),
    ("Beta", "b4", "2024-05-02 01:00", -60, "Unplanned", "Trees", 1.0, 0.01),
    ("Beta", "b5", "2024-05-03 00:00", None, "Unplanned", "Trees", 1.0, 0.01),
    ("Gamma", "g1", "2025-04-01 00:00", 45, "Unplanned", "meteor", 10.0, None),
    (
        "Gamma",
        "g2",
        "2024-07-01 00:00",
        10_000,
        "Unplanned ",
        "Human Error",
        None,
        None,
    ),
    (None, "n1", "2024-04-15 00:00", 20, "Unplanned", "other", 1.0, 0.01),
    ("Delta", "d1", "2024-08-01 00:00", 0.2 / 60, "Unplanned", "Trees", 1.0, 0.01),
    ("Delta", "d2", "2024-08-02 00:00", 15, None, "planned", 20.0, 0.3),
    ("Epsilon", None, "2024-09-01 00:00", 5, "Unplanned", "third_party", 5.0, 0.02),
)

EXAMPLE_RECORDS = [record(**dict(zip(COLUMNS, row, strict=True))) for row in ROWS]
