"""Reading text tables and running batch functions over them in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from inflight.operators.calls import ship_library
from inflight.operators.sinks import materialize
from inflight.session import new_table_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
PAGES = "page_id long, url string, html string"

# Bytes of text that a batch function sees at once; a longer text comes alone.
BATCH_BYTES = 8 << 20


def read_texts(spark: SparkSession, base_dir: str, table: str, schema: str) -> DataFrame:
    """One of the text tables of ``base_dir``, with its schema declared."""
    return spark.read.schema(schema).parquet(f"{base_dir}/{table}.parquet")


class Scratch:
    """Tables that a computation keeps in the shared workspace for as long as it needs them.

    Later steps start from the stored table, whatever executors are lost, and the
    shuffle files that led to it are freed at once.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        conf = self._spark.conf
        before = conf.get(FREE_SHUFFLES)
        conf.set(FREE_SHUFFLES, "true")
        try:
            self._paths[name] = new_table_path(self._spark, name)
            return materialize(df, self._paths[name])
        finally:
            conf.set(FREE_SHUFFLES, before)

    def free(self, name: str) -> None:
        """Delete a table that this object has stored; nothing may read it any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def byte_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of consecutive slices with about equal bytes, ``limit`` at most."""
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        rest = int(ends[-1] - done)
        share = done + rest / max(1, -(-rest // limit))
        to = max(at + 1, int(np.searchsorted(ends, share, side="right")))
        yield at, to - at
        at = to


def per_text(fn: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str, text: str | Column = "text") -> Column:
    """A column computed from whole texts, batch by batch.

    ``fn`` runs once per task and returns the function that maps an array of
    texts to an equally long array of results.
    """
    ship_library()
    spark_type = T._parse_datatype_string(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = fn()
        for texts in batches:
            parts = [apply(texts.slice(*s)).cast(arrow_type) for s in byte_slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    udf = F.arrow_udf(run, spark_type).asNondeterministic()
    return udf(F.col(text) if isinstance(text, str) else text)


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[dict]], schema: str, limit: int = BATCH_BYTES) -> DataFrame:
    """Rows that ``fn`` makes of each batch of ``limit`` bytes; ``df`` must hold a ``text`` column.

    ``fn`` yields dictionaries of columns (numpy arrays, Arrow arrays or lists).
    """
    ship_library()
    arrow_schema = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch.column("text"), limit):
                for columns in fn(batch.slice(*piece)):
                    yield pa.RecordBatch.from_arrays(
                        [as_arrow(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
                    )

    return df.mapInArrow(run, schema)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    """Values as an Arrow array; unsigned fingerprints keep their bits in signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)
