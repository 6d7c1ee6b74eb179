"""Column functions: coverage bands, rates, derived vaccination metrics, dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coverage band labels, from highest to lowest; the middle one has an en dash.
BAND_HIGH = "High (>=70%)"
BAND_MEDIUM = "Medium (40–69%)"
BAND_LOW = "Low (<40%)"

# Band thresholds on people vaccinated per hundred, inclusive.
HIGH_THRESHOLD = 70.0
MEDIUM_THRESHOLD = 40.0

# Look-ahead offset of the panel's future case columns, in rows.
LEAD_ROWS = 14

PER_100K = 100_000.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coverage_band(per_hundred: Column | str, high: float = HIGH_THRESHOLD,
                  medium: float = MEDIUM_THRESHOLD) -> Column:
    """Band of first-dose coverage; a missing value falls through to the low band."""
    v = _c(per_hundred)
    return (F.when(v >= F.lit(high), F.lit(BAND_HIGH))
            .when(v >= F.lit(medium), F.lit(BAND_MEDIUM))
            .otherwise(F.lit(BAND_LOW)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator; null when either is null or the denominator is 0."""
    n, d = _c(numerator), _c(denominator)
    return F.when(d != 0, n / d)


def rate_per(count: Column | str, population: Column | str, scale: float) -> Column:
    """count / population * scale, divided first; null for a null or zero population."""
    return safe_ratio(count, population) * F.lit(scale)


def per_100k(count: Column | str, population: Column | str) -> Column:
    return rate_per(count, population, PER_100K)


def unvaccinated_count(population: Column | str, people_vaccinated: Column | str) -> Column:
    """People not vaccinated; negative when coverage exceeds the population."""
    return _c(population) - _c(people_vaccinated)


def unvaccinated_complement(people_vaccinated_per_hundred: Column | str) -> Column:
    """The panel's share of unvaccinated people: 100 minus first-dose coverage."""
    return F.lit(100.0) - _c(people_vaccinated_per_hundred)


def unvaccinated_share(unvaccinated: Column | str, population: Column | str) -> Column:
    """The declared table's share: unvaccinated / population * 100."""
    return rate_per(unvaccinated, population, 100.0)


def to_bigint(c: Column | str) -> Column:
    """Round half away from zero and cast to bigint; nulls stay null."""
    return F.round(_c(c), 0).cast("bigint")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _c(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def hours_after_day_start(ts: Column | str, d: Column | str) -> Column:
    """Hours from 00:00 UTC of date ``d`` to timestamp ``ts``; negative if earlier."""
    day = F.unix_date(_c(d)).cast("bigint") * F.lit(86_400_000_000)
    return (F.unix_micros(_c(ts)) - day) / F.lit(3.6e9)


def day_start_utc(d: Column | str) -> Column:
    """00:00 UTC of a date as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("bigint") * F.lit(86400))


def check_max_length(c: Column | str, limit: int, name: str) -> Column:
    """Pass a string column through, failing the job on a value over ``limit`` characters."""
    col = _c(c)
    return F.when(F.length(col) > F.lit(limit),
                  F.raise_error(F.lit(f"{name} is longer than {limit} characters"))
                  ).otherwise(col).cast("string")
