"""Call operators: apply a slow function to every row of a DataFrame.

``fn`` is any thread-safe Python callable (typically a request to a web
service). Inputs are one or more columns; ``fn`` receives their values as
positional arguments. A row with a null input makes no call and gets a null
result. Answers always stay on the row that asked.

- :func:`call_per_row`: the baseline, one call at a time per task.
- :func:`call_concurrent`: many calls in flight per task on a bounded
  thread pool fed by Arrow batches (the fast path).
- :func:`call_keyed`: the answer packed with the input it answers.
- :func:`call_timed`: the answer plus the call's own elapsed seconds.
- :func:`call_groups`: each execution group runs in exactly one task.

All call UDFs are marked nondeterministic, so the optimizer never duplicates
them (for example into a filter on the result) and never reorders them past
filters written after the call. Spark may still re-run a task (failure,
speculation, or several actions on one DataFrame), so ``fn`` must be
idempotent; materialize results (see ``sinks``) before using them twice.
Total load on a service is (running tasks) x ``max_workers``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from inflight.operators.pool import _timed, ordered_calls

DEFAULT_MAX_WORKERS = 100


def ship_library() -> None:
    """Pickle this library's functions by value, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["inflight"])


def _cols(inputs: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(inputs, (str, Column)):
        inputs = [inputs]
    return [F.col(c) if isinstance(c, str) else c for c in inputs]


def _as_type(return_type: T.DataType | str) -> T.DataType:
    if isinstance(return_type, str):
        return T._parse_datatype_string(return_type)
    return return_type


def _arg_rows(batch) -> list:
    """Rows of call arguments from an Arrow batch; None where any input is null."""
    arrays = batch if isinstance(batch, tuple) else (batch,)
    columns = [a.to_pylist() for a in arrays]
    return [None if any(v is None for v in row) else row for row in zip(*columns)]


def concurrent_udf(
    fn: Callable,
    return_type: T.DataType | str,
    max_workers: int = DEFAULT_MAX_WORKERS,
    max_queued: int | None = None,
    timed: bool = False,
):
    """Arrow iterator UDF running ``fn`` on a per-task thread pool.

    With ``timed=True`` the UDF returns ``struct<result, elapsed_s double>``.
    """
    ship_library()
    result_type = _as_type(return_type)
    if timed:
        spark_type = T.StructType(
            [T.StructField("result", result_type), T.StructField("elapsed_s", T.DoubleType())]
        )
        call = _timed(fn)
    else:
        spark_type = result_type
        call = fn
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        args = (_arg_rows(b) for b in batches)
        for results in ordered_calls(args, call, max_workers, max_queued):
            if timed:
                results = [None if r is None else {"result": r[0], "elapsed_s": r[1]} for r in results]
            yield pa.array(results, type=arrow_type)

    return F.arrow_udf(run, spark_type).asNondeterministic()


def per_row_udf(fn: Callable, return_type: T.DataType | str):
    """Row-at-a-time Python UDF: at most one call in flight per task."""
    ship_library()
    spark_type = _as_type(return_type)

    def call(*args):
        if any(a is None for a in args):
            return None
        return fn(*args)

    return F.udf(call, spark_type, useArrow=False).asNondeterministic()


def call_per_row(
    df: DataFrame,
    fn: Callable,
    inputs: str | Column | Sequence[str | Column],
    output: str,
    return_type: T.DataType | str,
) -> DataFrame:
    """Baseline: add ``output = fn(*inputs)``, one call at a time per task."""
    return df.withColumn(output, per_row_udf(fn, return_type)(*_cols(inputs)))


def call_concurrent(
    df: DataFrame,
    fn: Callable,
    inputs: str | Column | Sequence[str | Column],
    output: str,
    return_type: T.DataType | str,
    max_workers: int = DEFAULT_MAX_WORKERS,
    max_queued: int | None = None,
) -> DataFrame:
    """Add ``output = fn(*inputs)`` with up to ``max_workers`` calls in flight per task.

    Spread the rows over enough tasks first (:func:`inflight.operators.groups.spread`):
    a table read from a few large files arrives in few partitions.
    """
    udf = concurrent_udf(fn, return_type, max_workers, max_queued)
    return df.withColumn(output, udf(*_cols(inputs)))


def call_keyed(
    df: DataFrame,
    fn: Callable,
    input_col: str,
    output: str,
    return_type: T.DataType | str,
    max_workers: int = DEFAULT_MAX_WORKERS,
) -> DataFrame:
    """Add ``output = struct(request, result)``: each answer with the input it answers.

    The struct itself is never null; for a null input both fields are null
    and no call is made.
    """
    udf = concurrent_udf(fn, return_type, max_workers)
    tmp = f"__{output}_result"
    return (
        df.withColumn(tmp, udf(F.col(input_col)))
        .withColumn(output, F.struct(F.col(input_col).alias("request"), F.col(tmp).alias("result")))
        .drop(tmp)
    )


def call_timed(
    df: DataFrame,
    fn: Callable,
    inputs: str | Column | Sequence[str | Column],
    output: str,
    return_type: T.DataType | str,
    elapsed_col: str = "elapsed_s",
    max_workers: int = DEFAULT_MAX_WORKERS,
) -> DataFrame:
    """Add ``output`` and ``elapsed_col``: each call's own duration in seconds,
    measured on the executor, excluding time waiting for a free worker."""
    udf = concurrent_udf(fn, return_type, max_workers, timed=True)
    tmp = f"__{output}_timed"
    return (
        df.withColumn(tmp, udf(*_cols(inputs)))
        .withColumn(output, F.col(f"{tmp}.result"))
        .withColumn(elapsed_col, F.col(f"{tmp}.elapsed_s"))
        .drop(tmp)
    )


def call_groups(
    df: DataFrame,
    fn: Callable,
    inputs: str | Column | Sequence[str | Column],
    output: str,
    return_type: T.DataType | str,
    group_col: str,
    n_groups: int,
    max_workers: int = DEFAULT_MAX_WORKERS,
) -> DataFrame:
    """Run every execution group's calls together in exactly one task.

    ``group_col`` holds integers in ``[0, n_groups)`` (see
    :func:`inflight.operators.groups.assign_groups`). ``repartitionById``
    places group g in partition g, so the groups become n_groups tasks, each
    with its own pool of ``max_workers``; the group streams through its task
    in Arrow batches and is never held in memory whole.
    """
    placed = df.repartitionById(n_groups, F.col(group_col).cast("int"))
    return call_concurrent(placed, fn, inputs, output, return_type, max_workers)
