"""Calls to several services of which some are down for a while.

A task that waits for one service would keep the others idle, and one that goes on
calling it wastes calls. :class:`OutageCalls` sets the rows of a silent service aside,
asks it again now and then with a single call, and catches up once it answers.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from itertools import islice
from typing import Any, NamedTuple

from inflight.functions.service import CallFailed


TURN_S = 0.02
MAX_TURN = 256


class Call(NamedTuple):
    """One row's call: its service, an id that the caller knows it by, and the arguments."""

    service: Hashable
    key: Any
    args: tuple


class Outcome(NamedTuple):
    """What became of a call; ``answered`` is false where the service was given up."""

    key: Any
    answered: bool
    result: Any
    n_failed: int


@dataclass
class _Service:
    waiting: deque = field(default_factory=deque)  # calls and how often each has failed
    proven: bool = False  # its latest call was answered
    running: int = 0
    silent_since: float | None = None  # start of the first call since its last answer
    next_try: float = 0.0
    given_up: bool = False
    turn: int = 1  # calls that a worker takes over at once

    def ready(self, now: float) -> bool:
        return bool(self.waiting) and (self.proven or (self.running == 0 and now >= self.next_try))


class OutageCalls:
    """Calls ``fn(*args)`` for rows of many services with ``max_workers`` calls in flight.

    A service that hasn't answered yet, or whose latest call raised
    :class:`~inflight.functions.service.CallFailed`, gets one call at a time, with ``pause_s``
    seconds between them. After ``give_up_s`` seconds without an answer it is given up, and all its
    rows are returned unanswered. At most ``max_waiting`` rows wait; beyond that no further
    rows are read until some are settled. Other exceptions are raised.

    A worker makes its calls one after the other. It takes over as many quick calls as fit into
    ``TURN_S`` seconds, as handing over each of them would take longer than the call. Calls that take
    longer are handed over singly.
    """

    def __init__(self, fn: Callable, max_workers: int, give_up_s: float = 30.0, pause_s: float = 1.0, max_waiting: int = 100_000):
        self._fn, self._max_workers, self._max_waiting = fn, max_workers, max_waiting
        self._give_up_s, self._pause_s = give_up_s, pause_s

    def _answers(self, calls: list[tuple[Call, int]]) -> tuple[list, bool]:
        """Answers to the first of ``calls``, until one fails or the turn is over, and whether one failed."""
        answers, end = [], time.monotonic() + TURN_S
        for call, _ in calls:
            try:
                answers.append(self._fn(*call.args))
            except CallFailed:
                return answers, True
            if time.monotonic() >= end:
                break
        return answers, False

    def run(self, calls: Iterable[Call]) -> Iterator[Outcome]:
        """The outcome of every call, in the order in which they are settled."""
        services: dict[Hashable, _Service] = {}
        running: dict = {}
        source, more, n_waiting = iter(calls), True, 0
        pool = ThreadPoolExecutor(self._max_workers, thread_name_prefix="inflight-outage")
        try:
            while True:
                now = time.monotonic()
                for service in services.values():
                    while len(running) < self._max_workers and service.ready(now):
                        turn = min(service.turn, len(service.waiting)) if service.proven else 1
                        taken = [service.waiting.popleft() for _ in range(turn)]
                        n_waiting -= turn
                        service.running += 1
                        if service.silent_since is None:
                            service.silent_since = now
                        running[pool.submit(self._answers, taken)] = (service, taken)
                if more and len(running) < self._max_workers and n_waiting < self._max_waiting:
                    read = 0
                    for call in islice(source, min(MAX_TURN, self._max_waiting - n_waiting)):
                        read += 1
                        service = services.setdefault(call.service, _Service())
                        if service.given_up:
                            yield Outcome(call.key, False, None, 0)
                        else:
                            service.waiting.append((call, 0))
                            n_waiting += 1
                    more = read > 0
                    if not any(future.done() for future in running):
                        continue
                elif not running and not n_waiting:
                    return
                tries = [s.next_try for s in services.values() if s.waiting and not s.proven and not s.running]
                pause = max(0.0, min(tries) - now) if tries and len(running) < self._max_workers else None
                if not running:
                    time.sleep(pause or 0.0)
                    continue
                for future in wait(running, pause, FIRST_COMPLETED).done:
                    service, taken = running.pop(future)
                    service.running -= 1
                    now = time.monotonic()
                    answers, failed = future.result()
                    for (call, n_failed), answer in zip(taken, answers):
                        yield Outcome(call.key, True, answer, n_failed)
                    left = taken[len(answers):]
                    service.turn = max(1, len(answers)) if left else min(MAX_TURN, max(service.turn, 2 * len(taken)))
                    if answers:
                        service.proven, service.silent_since, service.given_up = True, None, False
                    if failed:
                        call, n_failed = left[0]
                        left[0] = (call, n_failed + 1)
                        service.proven, service.next_try = False, now + self._pause_s
                        if service.silent_since is None:
                            service.silent_since = now
                        if now - service.silent_since >= self._give_up_s:
                            service.given_up = True
                    service.waiting.extendleft(reversed(left))
                    n_waiting += len(left)
                    if service.given_up and not service.running:
                        n_waiting -= len(service.waiting)
                        while service.waiting:
                            call, n_failed = service.waiting.popleft()
                            yield Outcome(call.key, False, None, n_failed)
        finally:
            pool.shutdown(cancel_futures=True)
