import math

import pytest

from faultledger.operators import profiling
from tests.support.comparing import collect_rows
from tests.support.records import create_records_df, utc

COLUMN_TYPES = {
    "place": "string",
    "count": "double",
    "filed.at": "timestamp",
    "feeder": "bigint",
    "unused": "int",
}

# Synthetic test data. Both timestamps have the same Auckland local time because DST ended between them.
EDGE_CASE_ROWS = [
    ("a", 0.0, utc("2024-04-06 13:30"), 2**53, None),
    ("A", -0.0, utc("2024-04-06 14:30"), 2**53 + 1, None),
    ("a ", math.nan, None, 2**53, None),
    ("", math.inf, None, None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize(
    ("copies", "counts"), [(0, [0] * 5), (1, [4, 2, 2, 2, 0]), (2, [4, 2, 2, 2, 0])]
)
def test_column_profile_has_exact_distinct_counts_and_includes_all_null_columns(
    spark, copies, counts
):
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in COLUMN_TYPES.items()
    )
    df = create_records_df(
        spark,
        [dict(zip(COLUMN_TYPES, values)) for values in EDGE_CASE_ROWS * copies],
        schema,
    )
    assert collect_rows(profiling.column_profile(df)) == [
        (name, index + 1, data_type, counts[index])
        for index, (name, data_type) in enumerate(COLUMN_TYPES.items())
    ]
