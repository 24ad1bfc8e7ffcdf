"""Bounded, order-preserving concurrent calls inside one Spark task.

A Spark task normally makes one blocking call at a time, so a cluster with
S task slots has at most S calls in flight however many rows wait. For I/O
bound work the task can instead hand its rows to a thread pool: the pool
keeps ``max_workers`` calls in flight while the task keeps reading input.

:func:`ordered_calls` is the only concurrency machinery in the library. It

- keeps at most ``max_workers`` calls in flight (the pool size),
- reads at most one batch beyond the oldest unfinished one once more than
  ``max_queued`` calls wait, so memory stays flat however large the partition,
- overlaps consecutive batches, so a slow call at the end of one batch does
  not idle the pool,
- returns each batch's results in input order, by position, so duplicated
  inputs keep their own answers,
- skips ``None`` inputs (no call, ``None`` result),
- on the first error cancels every queued call and re-raises it, failing the
  task with the function's own exception,
- lets a function leave a hanging call behind: a function with a method ``race``
  (see :class:`~inflight.operators.races.Hedged`) may answer from another thread, which
  then takes the place of the one that hangs, so that ``max_workers`` go on.

The pool is created inside the task; pools and locks cannot be pickled.
"""

from __future__ import annotations

import queue
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

Args = Sequence | None


def _timed(fn: Callable) -> Callable:
    """Wrap ``fn`` to return ``(result, elapsed_s)``; the clock starts when a
    worker thread picks the call up, so time waiting in the queue is excluded."""

    def call(*args):
        t0 = time.perf_counter()
        result = fn(*args)
        return result, time.perf_counter() - t0

    return call


class _Batch:
    """One input batch: its arguments, result slots and a completion count."""

    __slots__ = ("args", "results", "remaining", "lock", "done")

    def __init__(self, args: list[Args]):
        self.args = args
        self.results: list = [None] * len(args)
        self.remaining = sum(a is not None for a in args)
        self.lock = threading.Lock()
        self.done = threading.Event()
        if self.remaining == 0:
            self.done.set()

    def finish_one(self) -> None:
        with self.lock:
            self.remaining -= 1
            if self.remaining == 0:
                self.done.set()


def ordered_calls(
    batches: Iterable[list[Args]],
    fn: Callable,
    max_workers: int,
    max_queued: int | None = None,
) -> Iterator[list]:
    """Call ``fn(*args)`` for every non-None ``args`` of every batch, concurrently.

    Yields one list per input batch, aligned with it, in input order. At
    most ``max_workers`` long-lived threads take work items from one queue
    and write each result into its row's slot, so no per-call future or
    lock handoff is needed.
    """
    if max_workers < 1:
        raise ValueError("max_workers must be at least 1")
    limit = max_queued if max_queued is not None else max(16 * max_workers, 1024)
    work: queue.SimpleQueue = queue.SimpleQueue()
    stop = object()
    cancelled = threading.Event()
    errors: list[BaseException] = []
    n_workers = 0
    ended = threading.Semaphore(0)
    race = getattr(fn, "race", None)

    def finish(batch: _Batch, i: int, result, error: BaseException | None) -> None:
        if error is None:
            batch.results[i] = result
        else:
            errors.append(error)
            cancelled.set()
        batch.finish_one()

    def worker() -> None:
        while True:
            item = work.get()
            if item is stop:
                ended.release()
                return
            batch, i = item
            if cancelled.is_set():
                batch.finish_one()
            elif race is not None:
                if not race(batch.args[i], partial(finish, batch, i), worker):
                    return  # another thread goes on in this one's place
            else:
                try:
                    result, error = fn(*batch.args[i]), None
                except BaseException as exc:
                    result, error = None, exc
                finish(batch, i, result, error)

    def wait(batch: _Batch) -> list:
        batch.done.wait()
        if errors:
            raise errors[0]
        return batch.results

    pending: deque[tuple[_Batch, int]] = deque()
    queued = 0
    try:
        for args in batches:
            batch = _Batch(args)
            calls = batch.remaining  # before any worker counts it down
            for i, a in enumerate(args):
                if a is not None:
                    work.put((batch, i))
            while n_workers < min(max_workers, queued + calls):
                threading.Thread(target=worker, name="inflight-call", daemon=True).start()
                n_workers += 1
            pending.append((batch, calls))
            queued += calls
            # One batch beyond the oldest is always admitted, whatever its size.
            while pending and ((len(pending) > 1 and queued > limit) or pending[0][0].done.is_set()):
                head, calls = pending.popleft()
                queued -= calls
                yield wait(head)
            if errors:
                raise errors[0]
        while pending:
            yield wait(pending.popleft()[0])
    finally:
        cancelled.set()
        for _ in range(n_workers):
            work.put(stop)
        for _ in range(n_workers):
            ended.acquire()
