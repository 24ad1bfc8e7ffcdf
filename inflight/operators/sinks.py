"""Writing call results once so that later queries repeat no calls.

A DataFrame that contains call UDFs re-runs its calls on every action. The
results are therefore written to a table once and read back: later actions
scan the table instead of calling the service again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (making its calls once) and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite); partitions
    outside it keep their rows. Returns the whole stored table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return read_stored(df.sparkSession, path, df)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by these sinks with the columns of ``like``; it may hold no files."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def append_batch(df: DataFrame, path: str, batch_col: str, batch_id: int | str) -> None:
    """Append ``df`` as batch ``batch_id`` of the table at ``path``, idempotently.

    The batch lands in its own partition ``batch_col=batch_id`` and replaces
    any earlier attempt of the same batch, so replaying a batch after a
    restart leaves the table unchanged.
    """
    (
        df.withColumn(batch_col, F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an output table that may not hold a file yet; ``schema`` includes its partition columns."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
