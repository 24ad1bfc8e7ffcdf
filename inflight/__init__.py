"""inflight: I/O-bound enrichment of large Spark tables.

Applies slow functions (calls to web services and the like) to every row of a
DataFrame with many calls in flight inside each Spark task, keeps every answer
on its own row, and provides the Spark jobs that plan, audit and reuse such
calls: URL keys, result caches, call-log analytics and streaming enrichment.

Subpackages:

- ``sources``: declared schemas and readers for the request, endpoint,
  call-log, cache and run tables, plus small work-table builders.
- ``functions``: column expressions (URL keys, call outcomes, latencies).
- ``operators``: DataFrame operators (concurrent calls, spreading, ordinals,
  execution groups, sorted scans, as-of matching, rate-limited calls).
- ``plans``: complete jobs built from the operators, one per use case.
- ``streaming``: Structured Streaming versions of the enrichment jobs.
"""

from inflight.session import ensure_workspace, new_table_path, table_path

__all__ = ["ensure_workspace", "new_table_path", "table_path"]
