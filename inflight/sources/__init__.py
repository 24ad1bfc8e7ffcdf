"""Sources: declared table schemas, readers and work-table builders."""

from inflight.sources.tables import (
    CALL_LOG,
    ENDPOINTS,
    REQUESTS,
    RESULT_CACHE,
    RUNS,
    id_range,
    read_table,
    records_source,
    table_file,
)

__all__ = [
    "CALL_LOG",
    "ENDPOINTS",
    "REQUESTS",
    "RESULT_CACHE",
    "RUNS",
    "id_range",
    "read_table",
    "records_source",
    "table_file",
]
