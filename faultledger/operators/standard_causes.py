"""The built-in cause vocabulary, used by default when a job does not specify one."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.schemas import VOCABULARY_SCHEMA

# The eight standard cause categories, mapped to the lowercased aliases that distribution companies use in their
# filings. The typos are intentional: they appear in the source data.
STANDARD_CAUSE_ALIASES = {
    "Adverse Weather": (
        "3.0 adverse weather",
        "4.0 adverse environment",
        "adverse environment",
        "adverse environment - fire",
        "adverse environment - land slippage",
        "adverse weather",
        "adverse weather - snow/ice",
        "adverse weather - wind",
        "adverse weather - wind-blown debris (not trees)",
        "adverseweather",
        "lighting",
        "lightning",
        "lightning - lightning strike",
    ),
    "Defective Equipment": (
        "8.0 defective equipment",
        "defective equipment",
        "defective equipment - jumper failure",
        "defective equipment - line clash",
        "defective equipment - oh equipment failure",
        "defective equipment - ug equipment failure",
        "defective equipment - zone substation",
        "defectiveequipment",
    ),
    "Human Error": (
        "human element",
        "human error",
        "human error - load shedding - network load",
        "human error - potential switching error",
        "human error - potential workmanship",
        "human error - protection settings - incorrect/error",
        "humanerror",
    ),
    "Planned": (
        "11.0 planned shutdown",
        "planned",
        "planned capital / maintenance outage",
        "planned interruption",
        "planned outage",
        "planned shutdown",
        "planned shutdown - capital works",
        "planned shutdown - maintenance",
    ),
    "Third Party Interference": (
        "3rd party interference",
        "5.0 third party interference",
        "foreign interference",
        "third party",
        "third party interference",
        "third party interference - dig in",
        "third party interference - other",
        "third party interference - overhead contact",
        "third party interference - trees",
        "third party interference - vandalism/theft",
        "third party interference - vehicle damage",
        "third party services - customer request",
        "third-party interference",
        "third_party",
        "thirdpartyinterference",
        "transpower",
    ),
    "Unknown": (
        "9.0 cause unknown",
        "cause unknown",
        "causeunknown",
        "other",
        "other cause",
        "unknown",
        "unknown - cursory patrolled - cause unknown",
        "unknown - data quality",
        "unknown - not patrolled - cause unknown",
        "unknown - operational patrolled - cause unknown",
        "unknown cause",
    ),
    "Vegetation": (
        "2.0 vegetation",
        "trees",
        "vegeatation",
        "vegetation",
        "vegetation - inside zone",
        "vegetation - outside zone",
        "vegetation - wind-blown debris - trees",
    ),
    "Wildlife": (
        "6.0 wildlife",
        "wildlife",
        "wildlife - bird",
        "wildlife - other",
        "wildlife - possum",
    ),
}


def standard_vocabulary(spark: SparkSession) -> DataFrame:
    """Return the built-in vocabulary as a lookup table with ``alias`` and ``category`` columns."""
    entries = [
        {"alias": alias, "category": category}
        for category, aliases in STANDARD_CAUSE_ALIASES.items()
        for alias in aliases
    ]
    return create_small_dataframe(spark, entries, VOCABULARY_SCHEMA)
