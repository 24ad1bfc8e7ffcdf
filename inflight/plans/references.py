"""Fetching records that refer to further records, each of them once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.service import referring_lookup
from inflight.operators.calls import call_concurrent
from inflight.operators.groups import spread
from inflight.plans.common import call_tasks
from inflight.session import new_table_path
from inflight.sources.tables import read_table


def follow_references(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], tuple[str, list[str]]] = referring_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """The answers to all request URLs and to everything that answers name, directly or through others.

    ``service`` takes an item and returns its answer and the items it names. The items of one
    distance are called together and stored below ``output_path``. The names in their answers that
    have no stored answer yet are the next ones. So every item is called once, even where items
    name each other in a circle, and each distance starts from stored tables alone. Null names are skipped.
    """
    path = output_path or new_table_path(spark, "references")
    tasks = call_tasks(spark, n_tasks)

    def call(item: str) -> dict:
        answer, names = service(item)
        return {"answer": answer, "names": names}

    def stored(*distances: int) -> DataFrame:
        return spark.read.schema("item string, distance int, answer string, names array<string>").parquet(
            *[f"{path}/step-{d}" for d in distances]
        )

    named = read_table(spark, base_dir, "requests").select(F.col("url").alias("item"))
    distance = 0
    while True:
        items = named.where("item IS NOT NULL").distinct()
        if distance:
            items = items.join(stored(*range(distance)).select("item"), "item", "left_anti")
        called = call_concurrent(spread(items, tasks), call, "item", "call", "answer string, names array<string>", max_workers)
        called.select("item", F.lit(distance).alias("distance"), "call.*").write.parquet(f"{path}/step-{distance}")
        latest = stored(distance)
        if latest.isEmpty():
            return stored(*range(distance + 1)).drop("names")
        named = latest.select(F.explode("names").alias("item"))
        distance += 1
