"""Global orderings and prefix scans without a single-partition window.

``row_number()`` over an unpartitioned window sends every row through one
task. Here the order is computed the way a sort-based system would:

1. range-partition on the ordering keys and sort within partitions (Spark
   samples the keys, so a hot key value is split across partitions as long
   as the full ordering key is unique);
2. checkpoint, so that every later pass sees the same partition boundaries
   (the range bounds come from sampling, which need not repeat identically);
3. summarize each partition (row count, or a partial sum / maximum) into a
   table with one row per partition, which is bounded by the partition
   count and not by the data;
4. add each partition's exclusive prefix to its rows.

Step 4 is a broadcast join against the per-partition table for ordinals, and
a per-partition Arrow scan for general sums and maxima.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflight.operators.calls import ship_library
from inflight.session import ensure_workspace

_PID = "__pid"
_IDX = "__idx"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sort_checkpointed(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Globally sort ``df`` by range partitioning and persist it reliably.

    With ``distinct``, rows repeating the ordering key (named columns) are
    dropped inside the same exchange: range partitioning on the key already
    puts copies together, so de-duplication costs no second shuffle. The
    checkpoint goes to the session's checkpoint folder (shared storage on a
    cluster), so the result survives executor loss and cuts the lineage.
    """
    ensure_workspace(df.sparkSession)
    n = _partitions(df, partitions)
    keys = list(order_by)
    placed = df.repartitionByRange(n, *keys)
    if distinct:
        placed = placed.dropDuplicates([k for k in keys if isinstance(k, str)])
    return placed.sortWithinPartitions(*keys).checkpoint(eager=True)


def partition_offsets(df: DataFrame, name: str = "__before") -> DataFrame:
    """One row per non-empty partition of ``df``: its id and the rows before it.

    The per-partition counts (one number per partition, bounded by the
    partition count) are summed on the driver and come back as a small
    table for a broadcast join.
    """
    counts = sorted(
        (r[0], r[1])
        for r in df.groupBy(F.spark_partition_id().alias(_PID)).agg(F.count(F.lit(1))).collect()
    )
    rows, before = [], 0
    for pid, n in counts:
        rows.append((pid, before))
        before += n
    schema = T.StructType(
        [T.StructField(_PID, T.IntegerType(), False), T.StructField(name, T.LongType(), False)]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "ordinal",
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order, at any size.

    ``order_by`` should be a unique key (ties get an arbitrary but fixed
    order); with ``distinct``, copies of a key are numbered once. No step
    routes all rows through one task.
    """
    if distinct and not all(isinstance(k, str) for k in order_by):
        raise ValueError("distinct numbering needs the ordering key as column names")
    s = sort_checkpointed(df, order_by, partitions, distinct)
    offsets = partition_offsets(s)
    mid = F.monotonically_increasing_id()
    located = s.withColumn(_PID, F.spark_partition_id()).withColumn(
        _IDX, mid.bitwiseAND(F.lit((1 << 33) - 1))
    )
    return (
        located.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__before") + F.col(_IDX) + F.lit(1))
        .drop(_PID, _IDX, "__before")
    )


def _scan_partition_totals(sorted_df: DataFrame, value: str, op: str) -> list:
    agg = F.sum(value) if op == "sum" else F.max(value)
    rows = (
        sorted_df.groupBy(F.spark_partition_id().alias(_PID)).agg(agg.alias("v")).collect()
    )
    return [(r[_PID], r["v"]) for r in rows]


def with_prefix(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    name: str,
    op: str = "sum",
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Inclusive running ``sum`` or ``max`` of ``value`` in global ``order_by`` order.

    ``value`` must be a non-null integer column (use a neutral value such as
    0 where a row should not contribute). With ``distinct``, rows repeating
    the ordering key are dropped inside the range exchange. The
    per-partition totals, one number per partition, are combined on the
    driver and shipped to the tasks; each task then scans its sorted rows
    with numpy.
    """
    if op not in ("sum", "max"):
        raise ValueError("op must be 'sum' or 'max'")
    ship_library()
    prepared = df.withColumn(value, F.col(value).cast("long"))
    s = sort_checkpointed(prepared, order_by, partitions, distinct)
    totals = dict(_scan_partition_totals(s, value, op))
    carry: list[int] = []
    acc = 0 if op == "sum" else np.iinfo(np.int64).min
    for p in range(s.rdd.getNumPartitions()):
        carry.append(int(acc))
        t = totals.get(p)
        if t is not None:
            acc = acc + t if op == "sum" else max(acc, t)
    schema = T.StructType(list(s.schema.fields) + [T.StructField(name, T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.int64(carry[TaskContext.get().partitionId()])
        for b in batches:
            vals = b.column(b.schema.get_field_index(value)).to_numpy(zero_copy_only=False)
            vals = np.asarray(vals, dtype=np.int64)
            if len(vals) == 0:
                continue
            if op == "sum":
                run = np.cumsum(vals) + state
            else:
                run = np.maximum(np.maximum.accumulate(vals), state)
            state = run[-1]
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(run, type=pa.int64())],
                schema=b.schema.append(pa.field(name, pa.int64())),
            )

    return s.mapInArrow(scan, schema)


def _fingerprint(cols: Sequence[str]) -> Column:
    """64-bit hash of a row's values in ``cols``, in which null differs from every value."""
    return F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])


def number_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
    name: str = "run",
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number the runs of equal ``value_cols`` within each key, 1, 2, ...

    Rows are ordered by ``key_cols`` then ``order_cols``; a run is a maximal
    stretch of consecutive rows of one key with null-safe equal values. The
    rows are range partitioned on the whole order, so one key can span many
    tasks. Keys and values are compared by 64-bit fingerprints, so that what
    tasks learn of their neighbours is a few numbers each, however long the
    values are. With ``distinct``, rows repeating the whole ordering key are
    dropped inside the range exchange.
    """
    ship_library()
    keys, values = list(key_cols), list(value_cols)
    marked = df.withColumn("__key", _fingerprint(keys)).withColumn("__row", _fingerprint(keys + values))
    s = sort_checkpointed(marked, keys + list(order_cols), partitions, distinct)
    n_parts = s.rdd.getNumPartitions()

    def scan(batches, last, runs):
        """Yield (batch, run numbers, key starts), going on from the row and run before."""
        for b in batches:
            if not b.num_rows:
                continue
            marks = np.column_stack([b.column(c).to_numpy() for c in ("__key", "__row")])
            before = np.vstack([marks[:1] if last is None else [last], marks[:-1]])
            new_key, new_run = (marks != before).T
            if last is None:
                new_key[0] = new_run[0] = True
            started = np.cumsum(new_key | new_run)
            # Runs started before the current key's first row do not count for it.
            key_start = np.maximum.accumulate(np.where(new_key, np.arange(b.num_rows), -1))
            earlier = np.where(key_start >= 0, started[key_start] - 1, -runs)
            numbers = started - earlier
            last, runs = marks[-1], int(numbers[-1])
            yield b, numbers, new_key

    def last_marks(batches):
        last = None
        for b in batches:
            if b.num_rows:
                last = b.slice(b.num_rows - 1)
        if last is not None:
            task = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([task, *last.columns], names=["task", "key", "row"])

    marks = s.select("__key", "__row").mapInArrow(last_marks, "task int, key long, row long").collect()
    own = {r["task"]: (r["key"], r["row"]) for r in marks}
    before: list[tuple[int, int] | None] = [None]
    for p in range(n_parts):
        before.append(own.get(p, before[-1]))

    def last_runs(batches):
        task = TaskContext.get().partitionId()
        last_run, one_key = 0, True
        for _, numbers, new_key in scan(batches, before[task], 0):
            one_key = one_key and not new_key.any()
            last_run = int(numbers[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([last_run], pa.int64()), pa.array([one_key])],
            names=["task", "run", "one_key"],
        )

    ends = s.select("__key", "__row").mapInArrow(last_runs, "task int, run long, one_key boolean").collect()
    end = {r["task"]: (r["run"], r["one_key"]) for r in ends}
    runs_before = [0]
    for p in range(n_parts):
        run, one_key = end.get(p, (0, True))
        runs_before.append(runs_before[-1] + run if one_key else run)

    schema = T.StructType([*s.schema.fields, T.StructField(name, T.LongType())])
    names = schema.names

    def number(batches):
        task = TaskContext.get().partitionId()
        for b, numbers, _ in scan(batches, before[task], runs_before[task]):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(numbers, pa.int64())], names=names)

    return s.mapInArrow(number, schema).drop("__key", "__row")
