"""Deterministic stand-ins for external services.

Real enrichment calls a web service; jobs take that call as a plain Python
function. These stand-ins answer deterministically, so a job's output can be
checked exactly against a SQL expression of the same rule, and optionally
wait like a real service would.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable, Iterator


def md5_lookup(url: str) -> str:
    """Lower-case hex MD5 of the UTF-8 bytes of ``url``."""
    return hashlib.md5(url.encode("utf-8")).hexdigest()


def nominal_duration(row_id: int) -> int:
    """A call duration in whole seconds, 3, 4 or 5, without waiting."""
    return 3 + row_id % 3


def slow(fn: Callable, seconds: float) -> Callable:
    """Wrap ``fn`` so every call first waits ``seconds``, like a remote service."""

    def call(*args):
        time.sleep(seconds)
        return fn(*args)

    call.__name__ = f"slow_{getattr(fn, '__name__', 'call')}"
    return call


class CallFailed(Exception):
    """Raised by a service function for a call that failed and may be retried."""


def flaky_lookup(request_id: int, url: str, attempt: int) -> str:
    """Stand-in whose early attempts fail: attempt ``a`` fails while
    ``request_id mod 7 >= a + 3``; otherwise it answers like :func:`md5_lookup`."""
    if request_id % 7 >= attempt + 3:
        raise CallFailed(f"request {request_id} attempt {attempt} failed")
    return md5_lookup(url)


def paged_lookup(url_or_cursor: str) -> tuple[str, str | None]:
    """Stand-in that answers in pages: the answer and the next page's cursor, if any.

    The answer is the MD5 of the input and also the cursor; the last page's starts with 0 to 3.
    """
    answer = md5_lookup(url_or_cursor)
    return answer, None if answer[0] in "0123" else answer


def bulk_lookup(urls: list[str]) -> list[str]:
    """Stand-in that answers many URLs in one call, in their order."""
    return [md5_lookup(url) for url in urls]


def customer_service(name: str) -> Callable[[str], str]:
    """Stand-in for the customer service of that name; it always fails for answers starting with 0."""

    def call(customer: str) -> str:
        answer = md5_lookup(f"{name}:{customer}")
        if answer[0] == "0":
            raise CallFailed(f"{name} has no answer")
        return answer

    return call


def hanging_lookup(request_id: int, url: str, attempt: int) -> str:
    """Stand-in whose first call for every hundredth request takes a minute."""
    if attempt == 1 and request_id % 100 == 0:
        time.sleep(60)
    return md5_lookup(url)


class CallRefused(Exception):
    """Raised by a service function when the service has too many calls already."""


class BusyService:
    """Stand-in that refuses calls beyond a limit, which changes every ``period`` answers.

    Answers hold the limit and the accepted calls in flight when the call began. Every task gets
    a service of its own.
    """

    def __init__(self, limits: tuple[int, ...] = (32, 8), period: int = 500, seconds: float = 0.02):
        self._settings = (limits, period, seconds)
        self._running = self._answers = 0
        self._lock = threading.Lock()

    def __reduce__(self):
        return type(self), self._settings

    def __call__(self, url: str) -> dict:
        limits, period, seconds = self._settings
        with self._lock:
            allowed = limits[self._answers // period % len(limits)]
            accepted = self._running < allowed
            self._running += accepted
            running = self._running
        time.sleep(seconds)
        if not accepted:
            raise CallRefused(url)
        with self._lock:
            self._running -= 1
            self._answers += 1
        return {"result": md5_lookup(url), "allowed": allowed, "in_flight": running}


def referring_lookup(item: str) -> tuple[str, list[str]]:
    """Stand-in whose answer, an MD5, names two further items: its first and its second four characters."""
    answer = md5_lookup(item)
    return answer, [answer[:4], answer[4:8]]


def file_pieces(content: str, size: int = 64 << 10) -> Iterator[bytes]:
    """Stand-in for a file server: the UTF-8 bytes of ``content``, at most ``size`` at a time."""
    data = content.encode("utf-8")
    for at in range(0, len(data), size):
        yield data[at : at + size]


RUNNING = "running"


class TicketService:
    """Stand-in that takes work in and answers later; its tickets say when the work is done."""

    def submit(self, request_id: int, url: str) -> str:
        """Begin the work for a request, which takes 1 to 4 seconds, and return its ticket."""
        ready_at = time.time() + 1 + request_id % 4
        return f"{request_id}/{ready_at!r}/{md5_lookup(url)}"

    def collect(self, ticket: str) -> str:
        """The answer, or :data:`RUNNING` until the work is done."""
        _, ready_at, answer = ticket.split("/")
        return answer if time.time() >= float(ready_at) else RUNNING


class PartlyDown:
    """Stand-in for services of which some are down at first, and some always.

    ``down_s`` gives the seconds from the first call on in which an endpoint's calls fail, each
    after ``fail_s``. Every task gets services of its own.
    """

    def __init__(self, down_s: dict[int, float], fail_s: float = 1.0):
        self._settings = (down_s, fail_s)
        self._began: float | None = None

    def __reduce__(self):
        return type(self), self._settings

    def __call__(self, endpoint_id: int | None, url: str) -> str:
        down_s, fail_s = self._settings
        now = time.monotonic()
        if self._began is None:
            self._began = now
        if now - self._began < down_s.get(endpoint_id, 0.0):
            time.sleep(fail_s)
            raise CallFailed(f"endpoint {endpoint_id} is down")
        return md5_lookup(url)
