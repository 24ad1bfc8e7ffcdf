"""Byte-pair encoding and decoding by speculation and verification.

Merging a word pair by pair is slow; cutting it greedily into the longest known
tokens is fast and usually gives the same result. Whether it does can be told from
neighbouring tokens alone: an encoding is right if and only if no merge would have
joined two neighbours across their boundary before each was complete. All distinct
words of a batch are cut greedily, all neighbouring pairs are checked at once with
array operations, and only words with a failing pair are merged step by step.

Null texts count as empty: no tokens, and they decode to the empty text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm import pieces
from inflight.llm.texts import DOCUMENTS, map_texts, per_text, read_texts

# How byte-level vocabularies split text into words before merging.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = np.iinfo(np.int64).max
REMEMBERED = 400_000  # words whose encoding a task keeps for later batches, about 100 MB


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encoder and decoder for a byte-level vocabulary in the tokenizers library's JSON format."""

    def __init__(self, content: bytes):
        import regex

        settings = json.loads(content)
        splitter = settings["pre_tokenizer"]
        if settings["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("not a byte-level vocabulary that keeps texts as they are")
        model, letters = settings["model"], byte_letters()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._byte_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self._split_words = regex.compile(WORDS).findall
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else lambda text: [text]

        # When each token is made (-1: a single byte), and of which two.
        self._made = np.full(size, -1, np.int64)
        self._left = np.arange(size)
        self._right = np.arange(size)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self._left[pairs[:, 2]], self._right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self._made[pairs[:, 2]] = np.arange(len(pairs))
        self._ranks = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(pairs.tolist())}
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], order

        # Tokens that merging can really produce may be proposed.
        whole = self.stay_apart(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        reachable = np.zeros(size, dtype=bool)
        reachable[self._byte_ids] = True
        for (a, b, c), ok in zip(pairs.tolist(), whole.tolist()):
            reachable[c] = ok and reachable[a] and reachable[b]
        self._known = {self.bytes_of[i]: i for i in np.flatnonzero(reachable).tolist()}
        self._longest = max(map(len, self._known))
        self._remembered: dict[bytes, tuple[int, ...]] = {}

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins neighbours ``a`` and ``b`` across their boundary (before step ``until``).

        Goes back in time: of the two tokens at the boundary, the one made later
        falls apart again, and at each stage the two must not be a pair that is
        merged before either grows.
        """
        result = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_grows = np.full(len(a), NEVER) if until is None else until.copy()
        b_grows = a_grows.copy()
        a, b = a.copy(), b.copy()
        while len(at):
            keys = a * len(self._made) + b
            place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            rank = np.where(self._keys[place] == keys, self._key_ranks[place], NEVER)
            # Of equal pairs the left one is merged first.
            joined = (rank < a_grows) & (rank <= b_grows) & (rank < NEVER)
            if until is not None:
                joined &= rank < until[at]
            result[at[joined]] = False
            b_later = self._made[b] >= self._made[a]
            more = ~joined & ((self._made[a] >= 0) | (self._made[b] >= 0))
            b_grows = np.where(b_later, self._made[b], b_grows)
            a_grows = np.where(b_later, a_grows, self._made[a])
            a, b = np.where(b_later, a, self._right[a]), np.where(b_later, self._left[b], b)
            at, a, b, a_grows, b_grows = at[more], a[more], b[more], a_grows[more], b_grows[more]
        return result

    def propose(self, word: bytes) -> list[int]:
        """The longest known token from the left, again and again."""
        found, at, known = [], 0, self._known
        while at < len(word):
            end = min(len(word), at + self._longest)
            while (token := known.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: the earliest merge that applies, from the left, until none does.

        A heap of the pairs that may merge keeps this fast for very long words.
        """
        import heapq

        ids = [self._byte_ids[b] for b in word]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        heap = [(self._ranks[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self._ranks]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = self._ranks[a, b][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (pair := (ids[left], ids[right])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair][0], left, *pair))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each word; those of earlier calls are remembered."""
        new = [word for word in words if word not in self._remembered]
        found = [self.propose(word) for word in new]
        lengths = np.array([len(f) for f in found], np.int64)
        flat = np.fromiter((i for f in found for i in f), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(new)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * len(self._made) + flat[inner + 1], return_inverse=True)
        right = self.stay_apart(pairs // len(self._made), pairs % len(self._made))[which]
        for i in np.unique(owner[inner[~right]]).tolist():
            found[i] = self.merge(new[i])
        fresh = dict(zip(new, map(tuple, found)))
        encoded = [fresh[w] if w in fresh else self._remembered[w] for w in words]
        if len(self._remembered) + len(fresh) > REMEMBERED:
            self._remembered.clear()
        if len(fresh) <= REMEMBERED:
            self._remembered |= fresh
        return encoded

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text."""
        cut = pieces.cut(texts)
        parts, words = [], {}
        for piece in cut.distinct:
            part = []
            for i, span in enumerate(self._split_special(piece)):
                part += [span] if i % 2 else [words.setdefault(w, len(words)) for w in self._split_words(span)]
            parts.append(part)
        encoded = self.encode_words([w.encode() for w in words])
        ids = [
            [i for p in part for i in ([self.special[p]] if isinstance(p, str) else encoded[p])] for part in parts
        ]
        lengths = np.array([len(i) for i in ids], np.int64)
        flat = np.fromiter((i for part in ids for i in part), np.uint32, int(lengths.sum()))
        first = np.cumsum(lengths) - lengths
        for begin, end in zip(cut.texts[:-1], cut.texts[1:]):
            which = cut.which[begin:end]
            ends = np.cumsum(lengths[which])
            total = int(ends[-1]) if len(ends) else 0
            yield flat[np.repeat(first[which] - ends + lengths[which], lengths[which]) + np.arange(total)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the tokens, special ones included; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``) and return digests of both.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    content = Path(vocabulary).read_bytes()
    started = []

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        if not started:
            started.append(BytePairEncoder(content))
        encoder = started[0]
        rows = [
            (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            for ids in encoder.encode_batch(batch.column("text"))
        ]
        sizes, encoded, decoded = zip(*rows)
        yield {"doc_id": batch.column("doc_id"), "n_tokens": sizes, "ids_sha256": encoded, "decoded_sha256": decoded}

    return map_texts(
        docs.select("doc_id", "text"), encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with its token ids, their number, and whether they decode to the text again.

    The new columns are ``token_ids``, ``n_tokens`` and ``decodes``; columns of
    these names in ``docs`` are replaced.
    """
    content = Path(vocabulary).read_bytes()

    def start():
        encoder = BytePairEncoder(content)

        def encode(texts: pa.Array) -> pa.Array:
            ids = list(encoder.encode_batch(texts))
            same = [encoder.decode(i) == (t or "") for i, t in zip(ids, texts.to_pylist())]
            values = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(same, pa.bool_())], ["ids", "decodes"]
            )

        return encode

    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "n_tokens", "decodes")]
    encoded = docs.select(F.struct("*").alias("row"), per_text(start, "ids array<int>, decodes boolean", "text").alias("found"))
    return encoded.select(
        *kept, F.col("found.ids").alias("token_ids"), F.size("found.ids").alias("n_tokens"), F.col("found.decodes").alias("decodes")
    )


def document_encodings(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded text of every document."""
    return encoding_digests(read_texts(spark, base_dir, "documents", DOCUMENTS), vocabulary or default_vocabulary())
