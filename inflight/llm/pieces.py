"""Cutting texts into pieces that a tokenizer treats independently.

Byte-level tokenizers never join white space to what stands before it: a token
may start with white space, not continue into it. A text can therefore be cut
before white space that follows anything else, and its tokens are those of its
pieces. Natural text repeats its pieces, so each distinct one of a batch needs
to be encoded once only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from inflight.llm.fingerprints import BYTE_VALUES, SPACES, flat_text, span_hashes


class Pieces(NamedTuple):
    distinct: list[str]
    which: np.ndarray  # index into ``distinct`` of every piece, text after text
    texts: np.ndarray  # index of each text's first piece, and the total at the end


def cut(texts: pa.Array) -> Pieces:
    """The distinct pieces of a batch of texts and their order in each text."""
    data, starts = flat_text(texts)
    if not len(data):
        return Pieces([], np.empty(0, np.int64), np.zeros(len(starts), np.int64))
    begins = SPACES[data]
    begins[1:] &= ~SPACES[data[:-1]]
    # The last byte before may belong to a wider kind of white space, all of which
    # start with C2, E1, E2 or E3; no cut is made after any such character.
    wide = np.zeros(len(data), dtype=bool)
    wide[2:] |= data[:-2] == 0xC2
    wide[3:] |= np.isin(data[:-3], (0xE1, 0xE2, 0xE3))
    begins &= ~wide
    begins[starts[starts < len(data)]] = True
    first = np.flatnonzero(begins)
    end = np.append(first[1:], len(data))
    _, examples, which = np.unique(
        span_hashes(data, first, end, BYTE_VALUES), return_index=True, return_inverse=True
    )
    raw = data.tobytes()
    distinct = [raw[a:b].decode() for a, b in zip(first[examples].tolist(), end[examples].tolist())]
    return Pieces(distinct, which, np.searchsorted(first, starts))


def sum_per_text(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Sum of the pieces' values for every text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[texts[1:]] - sums[texts[:-1]]
