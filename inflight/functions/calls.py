"""Column expressions over the call log: outcomes, latencies and de-duplication.

All are built-in Spark expressions, so they are evaluated in the JVM inside
whole-stage code generation and can be pushed towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (null if either is null)."""
    return F.unix_micros(_c(end)) - F.unix_micros(_c(start))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Fractional milliseconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def latency_ms() -> Column:
    """Call latency in milliseconds; null while the call is unfinished."""
    return millis_between("started_at", "finished_at")


def is_success(status: Column | str = "status", finished: Column | str = "finished_at") -> Column:
    """A call succeeded when it finished with a 2xx status."""
    s = _c(status)
    return _c(finished).isNotNull() & F.coalesce(s.between(200, 299), F.lit(False))


def is_failure(status: Column | str = "status") -> Column:
    """Failed: no status, or a status outside 200..299."""
    s = _c(status)
    return s.isNull() | ~F.coalesce(s.between(200, 299), F.lit(False))


def status_class(status: Column | str = "status") -> Column:
    """'2xx' .. '5xx' for HTTP statuses, 'other' for any other code."""
    s = _c(status)
    return (
        F.when(s.between(200, 299), F.lit("2xx"))
        .when(s.between(300, 399), F.lit("3xx"))
        .when(s.between(400, 499), F.lit("4xx"))
        .when(s.between(500, 599), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def outcome(status: Column | str = "status", error: Column | str = "error") -> Column:
    """Status class when there is a status, else the error text, else 'unfinished'."""
    s = _c(status)
    return F.when(s.isNotNull(), status_class(s)).otherwise(
        F.coalesce(_c(error), F.lit("unfinished"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts), F.current_timezone()))


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    Copies are rare, so a map-side partial aggregation (a full sort of every
    row before the shuffle) would buy nothing: the rows are hash-partitioned
    on the key (adaptive execution may still coalesce the partitions) and
    copies are dropped after the single exchange. Project the needed
    columns first, so the shuffle carries only those.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).dropDuplicates(keys)
