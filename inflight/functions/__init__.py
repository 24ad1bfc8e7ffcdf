"""Column expressions and service stand-ins."""

from inflight.functions.calls import (
    distinct_by,
    is_failure,
    is_success,
    latency_ms,
    micros_between,
    millis_between,
    outcome,
    seconds_between,
    status_class,
    utc_date,
)
from inflight.functions.service import CallFailed, flaky_lookup, md5_lookup, nominal_duration, slow
from inflight.functions.urls import url_is_valid, url_key, with_url_key

__all__ = [
    "CallFailed",
    "distinct_by",
    "flaky_lookup",
    "is_failure",
    "is_success",
    "latency_ms",
    "md5_lookup",
    "micros_between",
    "millis_between",
    "nominal_duration",
    "outcome",
    "seconds_between",
    "slow",
    "status_class",
    "url_is_valid",
    "url_key",
    "utc_date",
    "with_url_key",
]
