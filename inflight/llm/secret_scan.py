"""Finding passwords, tokens and keys in text, source code and configuration.

Three patterns find what looks like a secret by itself: an assignment to a telling
name (``assign``), an access key id (``access``) and a long hexadecimal number
(``hex``). A lexer finds the secrets that no single pattern can see (``literal``):

1. Source code and configuration are read into pairs of a name and its values:
   ``name = "..."``, ``"name": "..."``, ``table["name"] = ...``, ``NAME=value``,
   ``f(name=value)`` and ``<name>value</name>``, also with several values joined by +.
2. Constants are propagated: in ``k = "a1b2..."; connect(password=k)`` the literal
   counts as a value of ``k`` and of ``password``.
3. Every literal is scored by the most sensitive name it reaches, times how much it
   looks like a random string. Literals inside a span of the patterns aren't repeated.

Positions are code points of the whole text, ends exclusive. Null and empty texts hold
no secrets. A row that is given twice is answered twice.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.texts import DOCUMENTS, per_text, read_texts

KINDS = ["assign", "access", "hex", "literal"]  # in the order of spans that start together
MIN_SCORE = 0.5
MIN_LITERAL = 8  # characters of a literal
RANDOM_BITS = 28.0  # a literal with as much information counts in full

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{16,}")

_QUOTED = r'''"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`'''
_VALUE = rf"(?:{_QUOTED}|[\w$][\w$.+/=~-]*+)"
PAIR = re.compile(
    rf"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["']?\]?[\x20\t]*+(?::=|=>|=|:|>)(?!=)[\x20\t]*+({_VALUE}(?:\s*+\+\s*+{_VALUE})*+)"""
)
VALUE = re.compile(_VALUE)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How much each part of a name says that its value is a secret; parts below zero say that it only describes one.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0, "token": 1.0,
    "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "bearer": 0.8, "auth": 0.6, "private": 0.5, "signing": 0.5,
    "encryption": 0.5, "access": 0.4, "api": 0.5, "key": 0.5, "salt": 0.5, "cookie": 0.4, "session": 0.4,
    "count": -0.7, "length": -0.7, "size": -0.7, "type": -0.7, "name": -0.7, "field": -0.7, "label": -0.7, "url": -0.7,
    "path": -0.7, "file": -0.7, "id": -0.4, "hint": -0.7, "policy": -0.7, "limit": -0.7, "public": -0.7,
}
PLACEHOLDER = re.compile(r"\s|\$\{|\{\{|%\(|example|changeme|placeholder|redacted|your[_-]|x{4}|\*{3}|^(.)\1*$", re.IGNORECASE)


def sensitivity(name: str) -> float:
    """How likely a value of this name is a secret, from 0 to 1."""
    return min(1.0, max(0.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name))))


def randomness(literal: str, quoted: bool) -> float:
    """How much a literal looks like a random string, from 0 to 1."""
    if len(literal) < MIN_LITERAL or PLACEHOLDER.search(literal):
        return 0.0
    if not quoted and not (re.search(r"\d", literal) and re.search(r"[A-Za-z]", literal)):
        return 0.0  # an ordinary word or number
    counts = Counter(literal).values()
    bits = sum(n * math.log2(len(literal) / n) for n in counts)
    return min(1.0, bits / RANDOM_BITS)


def named_literals(text: str) -> dict[tuple[int, int], tuple[float, str]]:
    """Span of every literal that a name reaches, with the best score and the name that gives it."""
    reached: dict[str, list[tuple[int, int, float]]] = {}
    found: dict[tuple[int, int], tuple[float, str]] = {}
    for pair in PAIR.finditer(text):
        name, literals = pair[1], []
        for value in VALUE.finditer(text, *pair.span(2)):
            quoted = value[0][0] in "\"'`"
            if not quoted and value[0] in reached:
                literals += reached[value[0]]
            else:
                begin, end = value.start() + quoted, value.end() - quoted
                literals.append((begin, end, randomness(text[begin:end], quoted)))
        # Only what can be a secret is remembered, so chains of names stay cheap.
        reached[name] = literals = sorted({literal for literal in literals if literal[2] > 0})
        weight = sensitivity(name)
        for begin, end, looks in literals if weight else []:
            found[begin, end] = max(found.get((begin, end), (0.0, "")), (weight * looks, name))
    return found


def secrets_in(text: str | None) -> list[dict]:
    """All secrets of one text, by start and kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), 1.0, m[1]) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end(), 1.0, None) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), 1.0, None) for m in HEX_NUMBER.finditer(text)]
    covered = sorted((begin, end) for begin, _, end, _, _ in found)
    at = reach = 0
    for (begin, end), (score, name) in sorted(named_literals(text).items()):
        while at < len(covered) and covered[at][0] <= begin:
            reach = max(reach, covered[at][1])
            at += 1
        if score >= MIN_SCORE and reach < end:
            found.append((begin, 3, end, score, name))
    return [
        {"kind": KINDS[kind], "start": begin, "end": end, "score": score, "name": name}
        for begin, kind, end, score, name in sorted(found, key=lambda s: s[:3])
    ]


def find_secrets(text: str | Column = "text") -> Column:
    """``array<struct<kind, start, end, score, name>>``: the secrets of each text; ``name`` is what it is assigned to."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("name", pa.string())]))
    return per_text(
        lambda: lambda texts: pa.array([secrets_in(t.as_py()) for t in texts], kind),
        "array<struct<kind: string, start: long, end: long, score: double, name: string>>", text,
    )


def span_list(spans: str | Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: how many each pattern found, and all spans with those of the lexer."""
    found = read_texts(spark, base_dir, "documents", DOCUMENTS).select("doc_id", find_secrets().alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *map(_count, KINDS[:3]),
        F.sha2(span_list(by_pattern), 256).alias("base_sha256"), span_list("found").alias("spans"), _count("literal"),
    )
