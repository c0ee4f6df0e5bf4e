"""Validation of raw API records before normalisation.

Records that cannot be stored cleanly are set aside in a quarantine table
with the reasons, and the rest continue to normalisation. Both sides come
from one pass over the same input, split by a filter on the computed reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import iso_to_millis

QUARANTINE_COLUMNS = ["run_id", "page_offset", "station", "date", "value", "reasons"]


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted list of problems of each raw record.

    ``no_station`` (NULL or only white space), ``no_date`` (NULL),
    ``bad_date`` (present but not ISO 8601 as normalisation accepts it) and
    ``no_value`` (NULL).
    """
    station, date, value = F.col("station"), F.col("date"), F.col("value")
    checks = [
        ("bad_date", date.isNotNull() & iso_to_millis(date).isNull()),
        ("no_date", date.isNull()),
        ("no_station", station.isNull() | station.rlike(r"(?U)^\s*$")),
        ("no_value", value.isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return raw.withColumn("reasons", F.array_sort(reasons))


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw records with at least one reason, repeats kept."""
    return with_reasons(raw).where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def accepted(raw: DataFrame) -> DataFrame:
    """Raw records with no reason: the input of normalisation."""
    return with_reasons(raw).where(F.size("reasons") == 0).drop("reasons")
