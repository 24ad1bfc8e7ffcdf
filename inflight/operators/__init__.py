"""DataFrame operators for concurrent calls and their layout."""

from inflight.operators.calls import (
    call_concurrent,
    call_groups,
    call_keyed,
    call_per_row,
    call_timed,
    concurrent_udf,
)
from inflight.operators.groups import assign_groups, pack_groups, row_ordinal, spread, spread_exact
from inflight.operators.ordering import number_runs, with_ordinal, with_prefix

__all__ = [
    "assign_groups",
    "call_concurrent",
    "call_groups",
    "call_keyed",
    "call_per_row",
    "call_timed",
    "concurrent_udf",
    "number_runs",
    "pack_groups",
    "spread",
    "spread_exact",
    "with_ordinal",
    "with_prefix",
]
