"""URL keys: examples and the laws that spelling variants share one key."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from inflight.functions.urls import url_key
from inflight.sources.tables import records_source

# Made-up URLs on reserved test domains, for the test.
EXAMPLES = [
    ("https://a.example.test/x?q=1", "https://a.example.test/x?q=1"),
    ("  HTTPS://A.Example.TEST/Path/?Q=A\t", "https://a.example.test/Path?Q=A"),
    ("https://a.example.test:443/x", "https://a.example.test/x"),
    ("http://a.example.test:80/", "http://a.example.test"),
    ("http://a.example.test:443/x", "http://a.example.test:443/x"),
    ("https://a.example.test///", "https://a.example.test"),
    ("https://a.example.test/x#frag/", "https://a.example.test/x#frag/"),
    ("https://a.example.test/château?q=%2F", "https://a.example.test/château?q=%2F"),
    ("a.example.test/x", None),
    ("htps://broken", None),
    ("https://", None),
    ("https:// a.example.test/", None),
    ("N/A", None),
    (" ", None),
    ("", None),
    (None, None),
]


def test_examples(spark):
    df = records_source(spark, [(i, u) for i, (u, _) in enumerate(EXAMPLES)], "i int, url string")
    got = {r.i: r.k for r in df.select("i", url_key("url").alias("k")).collect()}
    assert [got[i] for i in range(len(EXAMPLES))] == [k for _, k in EXAMPLES]


hosts = st.from_regex(r"[a-z][a-z0-9-]{0,8}(\.[a-z]{2,5}){1,2}", fullmatch=True)
paths = st.from_regex(r"(/[A-Za-z0-9%._-]{1,6}){0,3}", fullmatch=True)
queries = st.from_regex(r"(\?[a-z]=[A-Za-z0-9]{1,4})?", fullmatch=True)


@settings(max_examples=40, deadline=None)
@given(hosts, paths, queries, st.sampled_from(["http", "https"]), st.integers(0, 3), st.sampled_from(["", " ", "\t", "\r\n"]))
def test_laws(spark, host, path, query, scheme, slashes, blank):
    base = f"{scheme}://{host}{path}{query}"
    port = ":443" if scheme == "https" else ":80"
    variant = f"{blank}{scheme.upper()}://{host.upper()}{port}{path}{'/' * slashes}{query}{blank}"
    df = records_source(spark, [(base,), (variant,)], "url string")
    keys = [r.k for r in df.select(url_key("url").alias("k")).collect()]
    assert keys[0] is not None and keys[0] == keys[1]
