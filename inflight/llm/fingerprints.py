"""Fingerprints of words, pieces and windows, computed for whole Arrow batches.

All functions work on flat numpy arrays: the symbols (bytes or words) of many
texts one after the other, and ``starts``, the first symbol of each text plus
the total at the end. No word or window crosses from one text into the next.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The six ASCII characters that separate words: space and \x09 to \x0D.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POSITION_BITS = np.uint64(24)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random-looking 64-bit value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the start of each text among them (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Spans:
    """Fingerprints of any runs of symbols, from one pass of running sums."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _powers(_BASE, len(symbols)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(symbols) + 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of ``symbols[first:end]`` for each pair of positions."""
        return mix((self._sums[end] - self._sums[first]) * self._back[first] + (end - first).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` symbols from every position that has so many."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length : length + n] - self._sums[:n]) * self._back[:n] + np.uint64(length))


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fingerprint of the bytes ``first:end`` of each word or piece, in order."""
    hashes = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):  # parts of about 256 KB keep the tables in the processor's cache
        to = max(at + 1, int(np.searchsorted(first, first[at] + (1 << 18))))
        base = first[at]
        part = Spans(values[data[base : end[to - 1]]])
        hashes[at:to] = part.hashes(first[at:to] - base, end[at:to] - base)
        at = to
    return hashes


def word_bounds(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the index of its first word.

    ``between`` marks the bytes that separate words.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(starts), np.int64)
    letter = ~between[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    begins[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def word_hashes(
    data: np.ndarray, starts: np.ndarray, lower: bool = False, between: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word (``lower``: A-Z as a-z) and the first word of each text."""
    first, end, texts = word_bounds(data, starts, between)
    return span_hashes(data, first, end, LOWER_VALUES if lower else BYTE_VALUES), texts


class Runs(NamedTuple):
    """Consecutive windows that share one anchor, the smallest gram within each of them."""

    text: np.ndarray  # index of the text
    first: np.ndarray  # first window's start, counted from the start of the text
    last: np.ndarray  # last window's start
    anchor: np.ndarray  # fingerprint of the anchor gram
    label: np.ndarray  # fingerprint of all symbols the run covers, and of the anchor's place


def anchored_runs(symbols: np.ndarray, starts: np.ndarray, window: int, gram: int, part: int = 1 << 21) -> Runs:
    """Group all windows of ``window`` symbols by their anchor.

    Equal windows have equal anchors at equal places, wherever they occur, so
    windows can be compared anchor by anchor: an anchor that occurs once rules
    out every window around it. A text is handled in parts of ``part`` windows;
    where a part ends inside a run, the run is given in two pieces.
    """
    found = []
    long_enough = np.flatnonzero(np.diff(starts) >= window)
    at = 0
    while at < len(long_enough):
        begin = starts[long_enough[at]]
        to = max(at + 1, int(np.searchsorted(starts[long_enough + 1], begin + part, side="right")))
        texts = long_enough[at:to]
        end = starts[texts[-1] + 1]
        for low in range(begin, end - window + 1, part):
            high = min(end, low + part + window - 1)
            found.append(_runs(symbols[low:high], texts, starts[texts] - low, starts[texts + 1] - low, window, gram))
        at = to
    return Runs(*(np.concatenate(x) for x in zip(*found))) if found else Runs(*(np.empty(0, t) for t in (np.int64,) * 3 + (np.uint64,) * 2))


def _runs(symbols, texts, begins, ends, window, gram) -> Runs:
    spans = Spans(symbols)
    grams = spans.all_of(gram)
    smallest = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - gram + 1, 1
    while size < width:  # minimum of twice as many grams each time
        step = min(size, width - size)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        size += step
    place = (smallest & np.uint64((1 << 24) - 1)).astype(np.int64)
    inside = np.zeros(len(place) + 1, dtype=np.int64)
    np.add.at(inside, np.clip(begins, 0, len(place)), 1)
    np.add.at(inside, np.clip(ends - window + 1, 0, len(place)), -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(place), dtype=bool)
    change[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    change[begins[(begins > 0) & (begins < len(place))]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(place)) - 1
    keep = inside[first]
    first, last, place = first[keep], last[keep], place[first[keep]]
    owner = np.searchsorted(begins, first, side="right") - 1
    label = mix(spans.hashes(first, last + window) + (place - first).astype(np.uint64))
    return Runs(texts[owner], first - begins[owner], last - begins[owner], grams[place], label)
