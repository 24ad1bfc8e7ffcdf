"""Services whose answers don't map one call to one plain value: pages, bulk calls, several services, JSON."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.calls import is_success
from inflight.functions.service import bulk_lookup, customer_service, paged_lookup
from inflight.operators.calls import call_concurrent
from inflight.operators.groups import spread, spread_distinct
from inflight.operators.ordering import with_prefix
from inflight.operators.sinks import materialize
from inflight.plans.common import call_tasks, distinct_calls, small, spread_requests
from inflight.session import new_table_path
from inflight.sources.tables import read_table

PAGINATED_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT request_id, 1 AS page, md5(url) AS answer FROM requests WHERE url IS NOT NULL
  UNION ALL
  SELECT request_id, page + 1, md5(answer) FROM p WHERE answer[1] > '3')
SELECT request_id, page, answer FROM p
"""

FROM_SERVICES_SQL = """
WITH c AS (SELECT DISTINCT c_custkey, c_name FROM customer),
a AS (SELECT c_custkey, s, md5(s || ':' || c_name) AS h FROM c, (VALUES ('contact'), ('credit'), ('location')) v(s))
SELECT c_custkey, max(h) FILTER (s = 'contact' AND h[1] <> '0') AS contact,
       max(h) FILTER (s = 'credit' AND h[1] <> '0') AS credit,
       max(h) FILTER (s = 'location' AND h[1] <> '0') AS location,
       coalesce(list(s ORDER BY s) FILTER (h[1] = '0'), []) AS failed
FROM a GROUP BY c_custkey
"""

BULK_SQL = "SELECT DISTINCT request_id, endpoint_id, md5(url) AS result FROM requests"

CUSTOMER_SERVICES = {name: customer_service(name) for name in ("contact", "credit", "location")}


def enrich_paginated(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], tuple[str, str | None]] = paged_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Every page of every request's answer, one row per page.

    ``service`` takes a URL or a cursor and returns an answer and the next cursor, or
    None after the last page. A request's pages are fetched one after the other, those
    of many requests at the same time. Requests without a URL have no pages.
    """

    def all_pages(url: str) -> list[str]:
        answer, cursor = service(url)
        pages = [answer]
        while cursor is not None:
            answer, cursor = service(cursor)
            pages.append(answer)
        return pages

    requests = spread_requests(spark, base_dir, n_tasks, "url")
    called = call_concurrent(requests, all_pages, "url", "pages", "array<string>", max_workers)
    return called.select("request_id", F.posexplode("pages").alias("page", "answer")).withColumn("page", F.col("page") + 1)


def enrich_from_services(
    spark: SparkSession,
    base_dir: str,
    services: Mapping[str, Callable[[str], str]] = CUSTOMER_SERVICES,
    max_workers: int = 100,
    n_tasks: int | None = None,
    failures_path: str | None = None,
) -> DataFrame:
    """Each customer's answers from several services, and the names of those that failed.

    Every pair of customer and service is a call of its own, so a customer's calls run
    at the same time and a failed one leaves the others alone. Failed calls are written
    to ``failures_path`` with their error. A customer without a name makes no call.
    """
    services = dict(services)

    def call(service: str, name: str) -> dict:
        try:
            return {"answer": services[service](name), "error": None}
        except Exception as error:
            return {"answer": None, "error": f"{type(error).__name__}: {error}"}

    customers = spread_distinct(
        read_table(spark, base_dir, "customer").select("c_custkey", "c_name"), call_tasks(spark, n_tasks), "c_custkey"
    )
    calls = customers.withColumn("service", F.explode(F.array(*map(F.lit, services))))
    called = call_concurrent(calls, call, ["service", "c_name"], "result", "answer string, error string", max_workers)
    stored = materialize(called.select("c_custkey", "service", "result.*"), new_table_path(spark, "service-answers"))
    failed = F.col("error").isNotNull()
    stored.where(failed).drop("answer").write.parquet(failures_path or new_table_path(spark, "failed-calls"))
    return stored.groupBy("c_custkey").agg(
        *[F.max(F.when(F.col("service") == name, F.col("answer"))).alias(name) for name in services],
        F.sort_array(F.collect_list(F.when(failed, F.col("service")))).alias("failed"),
    )


def enrich_bulk(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[list[str]], list[str]] = bulk_lookup,
    max_urls: int = 100,
    max_bytes: int = 64_000,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Answer requests through calls that carry up to ``max_urls`` URLs and ``max_bytes`` of URL text.

    The URLs of an endpoint are laid end to end, each as long as the share of a call it
    takes, and cut into calls at equal distances; a URL that lies across a cut travels
    alone. That takes at most about twice the fewest possible calls, and the cuts come
    from one running sum, whatever the size of an endpoint. ``bulk_id`` is the smallest
    request of the call. Requests without a URL are not sent. A service that answers more or
    fewer URLs than it was sent fails the job, since answers are told apart by their place.
    """
    requests = read_table(spark, base_dir, "requests").select("request_id", "endpoint_id", "url")
    # In units of 1 / (max_urls * max_bytes) of a call.
    whole = max_urls * max_bytes
    share = F.greatest(F.lit(max_bytes), F.octet_length("url") * max_urls).cast("long")
    laid = with_prefix(
        requests.where("url IS NOT NULL").withColumn("share", share), ["endpoint_id", "request_id"], "share", "end", distinct=True
    ).withColumn("endpoint", F.struct("endpoint_id"))
    begins = laid.groupBy("endpoint").agg(F.min(F.col("end") - F.col("share")).alias("begin"))
    first, last = (F.floor((F.col("end") - F.col("begin") - x) / whole) for x in (F.col("share"), F.lit(1)))
    bulks = (
        laid.join(small(begins), "endpoint")
        .groupBy("endpoint", first.alias("cut"), F.when(first != last, F.col("request_id")).alias("alone"))
        .agg(F.sort_array(F.collect_list(F.struct("request_id", "url"))).alias("items"))
        .select("endpoint.endpoint_id", "items")
    )

    def call(urls: list[str]) -> list[str]:
        answers = service(urls)
        if len(answers) != len(urls):
            raise ValueError(f"the service gave {len(answers)} answers to {len(urls)} URLs")
        return answers

    called = call_concurrent(
        spread(bulks, call_tasks(spark, n_tasks)), call, F.col("items.url"), "results", "array<string>", max_workers
    )
    answered = called.select(
        "endpoint_id", F.col("items")[0]["request_id"].alias("bulk_id"), F.inline(F.arrays_zip("items", "results"))
    ).select("items.request_id", "endpoint_id", "bulk_id", F.col("results").alias("result"))
    unsent = requests.where("url IS NULL").select(
        "request_id", "endpoint_id", F.lit(None).cast("long").alias("bulk_id"), F.lit(None).cast("string").alias("result")
    )
    return answered.unionByName(unsent.dropDuplicates(["request_id"]))


def read_answer(text: str) -> dict | None:
    """The typed fields of a JSON answer, or None if it is not an object with all of them."""

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        answer = json.loads(text, parse_constant=refuse, parse_int=float)
        fields = {name: answer[name] for name in ("ref", "score", "label", "note")}
        for name in ("ref", "label", "note"):
            fields[name].encode()  # fails for half a surrogate pair, which no text can hold
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError):
        return None
    return fields if isinstance(fields["score"], float) else None


def typed_answers(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The latest successful answer of each request as typed columns.

    Answers are written as two tables below ``output_path``: ``verdict=typed``, and
    ``verdict=quarantine`` with the raw text of those that can't be read.
    """
    latest = (
        distinct_calls(spark, base_dir, "request_id", "started_at", "response", where=is_success())
        .groupBy("request_id")
        .agg(F.max(F.struct("started_at", "call_id", "response")).alias("call"))
        .select("request_id", "call.call_id", "call.response")
    )
    read = call_concurrent(
        latest, read_answer, "response", "answer", "ref string, score double, label string, note string", max_workers=1
    )
    readable = F.col("answer").isNotNull()
    path = output_path or new_table_path(spark, "typed-answers")
    columns = read.select(
        "request_id", "call_id", "answer.*", readable.alias("readable"), F.when(~readable, F.col("response")).alias("raw"),
        F.when(readable, "typed").otherwise("quarantine").alias("verdict"),
    )
    columns.write.mode("overwrite").partitionBy("verdict").parquet(path)
    return spark.read.schema(columns.schema).parquet(path).drop("raw", "verdict")
