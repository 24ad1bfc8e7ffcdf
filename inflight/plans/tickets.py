"""Enrichment through services that hand out a ticket and answer later."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.service import RUNNING, TicketService
from inflight.operators.calls import call_concurrent, ship_library
from inflight.operators.pool import ordered_calls
from inflight.operators.sinks import append_batch, read_output
from inflight.plans.common import call_tasks, spread_requests
from inflight.session import ensure_workspace, new_table_path

TICKETS = "request_id long, ticket string, submitted_at double, part string"


def collect_answers(tickets: DataFrame, service: TicketService, max_workers: int, pause_s: float) -> DataFrame:
    """Each ticket's answer and the seconds since its submission.

    ``tickets`` holds ``request_id``, ``ticket`` and ``submitted_at``. A task asks for all open tickets
    of a batch in turn, then again for those whose work still runs, so no ticket holds up another one.
    """
    ship_library()
    schema = pa.schema([("request_id", pa.int64()), ("ticket", pa.string()), ("waited_s", pa.float64()), ("result", pa.string())])

    def ask(ticket: str) -> tuple[str, float]:
        return service.collect(ticket), time.time()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("request_id", "ticket", "submitted_at"))))
            while rows:
                (answers,) = ordered_calls([[(ticket,) for _, ticket, _ in rows]], ask, max_workers)
                done = [
                    {"request_id": i, "ticket": ticket, "waited_s": at - submitted, "result": answer}
                    for (i, ticket, submitted), (answer, at) in zip(rows, answers)
                    if answer != RUNNING
                ]
                rows = [row for row, (answer, _) in zip(rows, answers) if answer == RUNNING]
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema)
                if rows:
                    time.sleep(pause_s)

    return tickets.mapInArrow(collect, "request_id long, ticket string, waited_s double, result string")


def enrich_async_jobs(
    spark: SparkSession,
    base_dir: str,
    service: TicketService = TicketService(),
    max_workers: int = 10,
    n_tasks: int | None = None,
    n_parts: int = 4,
    pause_s: float = 0.2,
    store_path: str | None = None,
) -> DataFrame:
    """Answer requests through a service that takes work in and is asked for the answer later.

    All requests are submitted first, in ``n_parts`` parts, while the work for earlier ones already runs.
    The tickets of a part are stored in ``store_path`` as soon as it is submitted. Answers are asked for only
    with stored tickets. A run that continues an earlier one with the same ``store_path`` submits
    just the requests without a ticket. Requests without a URL are not submitted.
    """
    ensure_workspace(spark)
    store = store_path or new_table_path(spark, "tickets")
    tasks = call_tasks(spark, n_tasks)
    requests = spread_requests(spark, base_dir, tasks, "url")
    open_requests = (
        requests.where("url IS NOT NULL")
        .join(read_output(spark, store, TICKETS), "request_id", "left_anti")
        .withColumn("part", F.pmod(F.xxhash64("request_id"), F.lit(n_parts)))
        .checkpoint()
    )

    def submit(request_id: int, url: str) -> dict:
        submitted_at = time.time()
        return {"ticket": service.submit(request_id, url), "submitted_at": submitted_at}

    for part in range(n_parts):
        of_part = open_requests.where(F.col("part") == part).repartition(tasks, "request_id")
        called = call_concurrent(of_part, submit, ["request_id", "url"], "call", "ticket string, submitted_at double", max_workers)
        append_batch(called.select("request_id", "call.*"), store, "part", f"{part}-{uuid.uuid4().hex[:12]}")

    tickets = read_output(spark, store, TICKETS).drop("part").repartition(tasks, "request_id")
    answers = collect_answers(tickets, service, max_workers, pause_s)
    return requests.select("request_id").join(answers, "request_id", "left").select("request_id", "ticket", "waited_s", "result")
