"""Toxicity scores from a small recurrent network.

The text is cut into overlapping windows of words. In each, two gated recurrent
units read the words forwards and backwards, attention weighs what they found, and
a logistic output scores it. A text is as toxic as its worst window, so one insult
in a long text still counts, and all windows of all texts are scored.

A word's input has two parts: a vector of its own if it was frequent enough in
training, and the mean of the vectors of its character trigrams, which also covers
words never seen. The network is trained in numpy on a bounded, balanced sample of
labelled texts; the true share of toxic texts sets its threshold afterwards.

Null texts, empty texts and texts of white space only get the score of a text
without evidence. If either class has no labelled text, every score is the share of
toxic labels (0 without labels).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.fingerprints import flat_text, word_bounds, span_hashes, LOWER_VALUES
from inflight.llm.texts import DOCUMENTS, LABELS, per_text, read_texts

SAMPLE_PER_CLASS = 3000  # labelled texts of either class that training sees, at most
MIN_TEXTS = 3  # labelled texts a word must occur in to get a vector of its own
WORD_SIZE, CHAR_SIZE, TRIGRAMS, HIDDEN = 8, 8, 4096, 8
WINDOW, STRIDE = 64, 48
BATCH, RATE = 128, 0.01
EPOCHS, MIN_STEPS = 5, 160  # small samples get more epochs, until so many steps are made

# ASCII characters other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words:
    """The words of a batch of texts: distinct ones, and which of them stands where."""

    def __init__(self, texts: pa.Array):
        data, starts = flat_text(texts)
        first, end, self.texts = word_bounds(data, starts, BETWEEN)
        hashes = span_hashes(data, first, end, LOWER_VALUES)
        self.hashes, examples, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        # Trigrams of every distinct word, with a separator on both sides.
        sizes = end[examples] - first[examples]
        self.begins = np.cumsum(sizes) - sizes
        at = np.repeat(first[examples] - self.begins, sizes) + np.arange(sizes.sum())
        letters = LOWER_VALUES[data[at]] if len(at) else np.empty(0, np.uint64)
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        before[self.begins] = 1
        after[self.begins + sizes - 1] = 1
        mixed = before * np.uint64(31) + letters * np.uint64(1_000_003) + after * np.uint64(17)
        self.trigrams = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        self.sizes = sizes

    def letters(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Trigrams of the distinct words ``used``, one word after the other, and where each begins."""
        sizes = self.sizes[used]
        begins = np.cumsum(sizes) - sizes
        return self.trigrams[np.repeat(self.begins[used] - begins, sizes) + np.arange(sizes.sum())], begins

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and text of every window; each text with words has at least one."""
        n = np.diff(self.texts)
        count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
        owner = np.repeat(np.arange(len(n)), count)
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = self.texts[owner] + number * STRIDE
        return first, np.minimum(WINDOW, self.texts[owner + 1] - first), owner


class Network:
    """Bidirectional gated recurrent units with attention pooling."""

    def __init__(self, vocabulary: np.ndarray, log_odds: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)

        def weights(*shape):
            return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.vocabulary = vocabulary
        inputs = WORD_SIZE + CHAR_SIZE
        words = (random.normal(size=(len(vocabulary) + 1, WORD_SIZE)) * 0.05).astype(np.float32)
        words[1:, 0] = log_odds  # a start that training improves on
        words[0] = 0
        self.p = {
            "words": words, "trigrams": (random.normal(size=(TRIGRAMS, CHAR_SIZE)) * 0.1).astype(np.float32),
            "attend": np.zeros(2 * HIDDEN, np.float32), "out": weights(2 * HIDDEN) * 0.5, "bias": np.zeros(1, np.float32),
        }
        for side in ("forward", "backward"):
            self.p |= {f"{side}_in": weights(inputs, 3 * HIDDEN), f"{side}_state": weights(HIDDEN, 3 * HIDDEN), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.shift = 0.0

    def rows(self, words: Words) -> np.ndarray:
        """Each distinct word's row in the word table (0: none)."""
        if not len(self.vocabulary):
            return np.zeros(len(words.hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words.hashes, place + 1, 0)

    def inputs(self, words: Words, rows: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Input vectors of the distinct words ``used``."""
        trigrams, begins = words.letters(used)
        letters = np.add.reduceat(self.p["trigrams"][trigrams], begins, axis=0) / words.sizes[used, None]
        return np.concatenate([self.p["words"][rows[used]], letters], axis=1).astype(np.float32)

    def forward(self, projected: dict[str, np.ndarray], place: np.ndarray, length: np.ndarray, keep: bool = False):
        """Logits of windows; ``place`` (time, window) says which distinct word stands where."""
        steps, count = place.shape
        inside = np.arange(steps)[:, None] < length
        states = np.empty((steps, count, 2 * HIDDEN), np.float32)
        kept = {}
        for at, side in ((0, "forward"), (HIDDEN, "backward")):
            state = np.zeros((count, HIDDEN), np.float32)
            recurrent, seen = self.p[f"{side}_state"], []
            for t in range(steps) if side == "forward" else range(steps - 1, -1, -1):
                x, h = projected[side][place[t]], state @ recurrent
                gates = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * h[:, 2 * HIDDEN :])
                after = np.where(inside[t][:, None], new + hold * (state - new), state)
                if keep:
                    seen.append((t, state, hold, reset, new, h[:, 2 * HIDDEN :]))
                state = states[t, :, at : at + HIDDEN] = after
            kept[side] = seen
        scores = np.where(inside, states @ self.p["attend"], -np.inf)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        logits = pooled @ self.p["out"] + self.p["bias"][0]
        return (logits, (inside, states, share, pooled, kept)) if keep else logits

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {s: vectors @ self.p[f"{s}_in"] + self.p[f"{s}_bias"] for s in ("forward", "backward")}

    def gradients(self, vectors: np.ndarray, place: np.ndarray, length: np.ndarray, truth: np.ndarray):
        """Gradients of the mean logistic loss, and those of the distinct words' vectors."""
        logits, (inside, states, share, pooled, kept) = self.forward(self.project(vectors), place, length, keep=True)
        error = (_sigmoid(logits) - truth).astype(np.float32) / len(truth)
        g = {"out": error @ pooled, "bias": np.array([error.sum()], np.float32)}
        d_pooled = error[:, None] * self.p["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_scores = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_scores, states)
        d_states = share[:, :, None] * d_pooled + d_scores[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for at, side in ((0, "forward"), (HIDDEN, "backward")):
            recurrent = self.p[f"{side}_state"]
            d_projected = np.zeros((len(vectors), 3 * HIDDEN), np.float32)
            g[f"{side}_state"] = np.zeros_like(recurrent)
            d_next = np.zeros((place.shape[1], HIDDEN), np.float32)
            for t, state, hold, reset, new, h in reversed(kept[side]):
                d_after = d_next + d_states[t, :, at : at + HIDDEN]
                live = d_after * inside[t][:, None]
                d_new = live * (1 - hold) * (1 - new * new)
                d_hold = live * (state - new) * hold * (1 - hold)
                d_reset = d_new * h * reset * (1 - reset)
                d_h = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
                d_next = d_after - live + live * hold + d_h @ recurrent.T
                g[f"{side}_state"] += state.T @ d_h
                np.add.at(d_projected, place[t], np.concatenate([d_hold, d_reset, d_new], axis=1))
            g[f"{side}_in"] = vectors.T @ d_projected
            g[f"{side}_bias"] = d_projected.sum(axis=0)
            d_vectors += d_projected @ self.p[f"{side}_in"].T
        return g, d_vectors

    def score_windows(self, words: Words, part: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Logit and text of every window."""
        first, length, owner = words.windows()
        every = np.arange(len(words.hashes))
        projected = self.project(self.inputs(words, self.rows(words), every))
        logits = np.empty(len(first), np.float32)
        for at in range(0, len(first), part):
            some = slice(at, at + part)
            logits[some] = self.forward(projected, self.place(words, first[some], length[some]), length[some])
        return logits, owner

    @staticmethod
    def place(words: Words, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        at = first + np.minimum(np.arange(length.max())[:, None], length - 1)
        return words.which[at]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        logits = np.full(len(texts), -np.inf, np.float32)
        words = Words(texts)
        if len(words.which):
            found, owner = self.score_windows(words)
            np.maximum.at(logits, owner, found)
        return _sigmoid(np.where(np.isinf(logits), self.p["bias"][0], logits).astype(np.float64) + self.shift)


def train(texts: list[str], toxic: np.ndarray, share: float) -> Network:
    """A network for texts of which ``share`` are toxic, from a sample that holds both classes."""
    words = Words(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.texts))
    pairs = np.unique(owner * len(words.hashes) + words.which)
    in_text, word = pairs // len(words.hashes), pairs % len(words.hashes)
    bad = np.bincount(word, toxic[in_text], len(words.hashes))
    good = np.bincount(word, 1 - toxic[in_text], len(words.hashes))
    frequent = np.flatnonzero(bad + good >= MIN_TEXTS)
    n_bad, n_good = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    log_odds = np.log((bad[frequent] + 1) / (n_bad + 2)) - np.log((good[frequent] + 1) / (n_good + 2))
    network = Network(words.hashes[frequent], log_odds.astype(np.float32))

    first, length, owner = words.windows()
    weight = np.zeros(len(words.hashes))
    weight[frequent] = np.maximum(0, log_odds - 1)
    sums = np.concatenate([[0], np.cumsum(weight[words.which])])
    logits = sums[first + length] - sums[first]
    random = np.random.default_rng(1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    rows = network.rows(words)
    n_batches = -(-len(np.unique(owner)) // BATCH)
    for _ in range(max(EPOCHS, -(-MIN_STEPS // n_batches))):
        # Each text is represented by the window that looks worst so far.
        order = np.lexsort((logits, owner))
        worst = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        worst = random.permutation(worst)
        for at in range(0, len(worst), BATCH):
            some = worst[at : at + BATCH]
            place = network.place(words, first[some], length[some])
            used, place = np.unique(place, return_inverse=True)
            vectors = network.inputs(words, rows, used)
            g, d_vectors = network.gradients(vectors, place.reshape(length[some].max(), -1), length[some], toxic[owner[some]])
            g["words"] = np.zeros_like(network.p["words"])
            np.add.at(g["words"], rows[used], d_vectors[:, :WORD_SIZE])
            g["words"][0] = 0
            g["trigrams"] = np.zeros_like(network.p["trigrams"])
            trigrams, _ = words.letters(used)
            np.add.at(g["trigrams"], trigrams, np.repeat(d_vectors[:, WORD_SIZE:] / words.sizes[used, None], words.sizes[used], axis=0))
            step += 1
            for k, grad in g.items():
                mean, square = moments[k]
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                network.p[k] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        logits, _ = network.score_windows(words)
    sampled = toxic.mean()
    network.shift = float(np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))
    return network


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | float:
    """Train on labelled texts: those of each class with the smallest hashes of their ids.

    The driver receives ``2 * per_class`` texts at most. Without texts of both
    classes the result is the share of toxic labels.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.0
    picked = labels.limit(0)
    for kind in (0, 1):
        picked = picked.unionByName(labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").collect()
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return share
    return train([r["text"] for r in rows], toxic, share)


def score_toxicity(model: Network | float, text: str | Column = "text") -> Column:
    """Probability (double) that each text is toxic."""
    if not isinstance(model, Network):
        return F.lit(float(model))
    return per_text(lambda: lambda texts: pa.array(model.score(texts), pa.float64()), "double", text)


def document_toxicity(spark: SparkSession, base_dir: str, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Toxicity of every document, learned from the labels of the other folds.

    A document's fold is the CRC-32 of its id, written as text, modulo ``folds``.
    """
    docs = read_texts(spark, base_dir, "documents", DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    model = fit_toxicity(docs, read_texts(spark, base_dir, "labels", LABELS).where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score_toxicity(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
