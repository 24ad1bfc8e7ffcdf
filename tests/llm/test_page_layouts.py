"""Layouts that pages really have. All pages are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from inflight.llm.main_text import extract, page_texts

STORY = "The old mill stood by the river for two hundred years. Nobody in the village knew who had built it."
MORE = "In spring the water rose to the second step, and the miller moved his flour upstairs until May."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<form id='aspnetForm'><nav><a href='/'>Home</a></nav><article><p>{STORY}</p></article></form>", STORY),
        (f"<form id='aspnetForm'><div id='nav'><a href='/'>Home</a></div><main><p>{STORY}</p><form><label>Mail</label></form></main></form>", STORY),
        (f"<article><h2 id='social-history'>Social history</h2><p>{STORY}</p></article>", f"Social history\n{STORY}"),
        (f"<article><h2 id='navigation'>Navigation</h2><p>{STORY}</p></article>", f"Navigation\n{STORY}"),
        (f"<article><p>{STORY}</p><section id='related-work'><h2>Related work</h2><p>{MORE}</p></section></article>", f"{STORY}\nRelated work\n{MORE}"),
        (f"<article><p>{STORY} <span class='ad'>Buy shoes now!</span></p></article>", STORY),
        (f"<article><p>{STORY}</p><div id='related-posts'><p>{MORE}</p></div></article>", STORY),
        (f"<article><p>{STORY}</p></article><div id='comments-section'><p>{MORE}</p></div>", STORY),
    ],
)
def test_layout(page, text):
    assert extract(f"<html><head><title>t</title></head><body>{page}</body></html>", np.zeros(6)) == text


def test_deep_pages_take_linear_time():
    for page in ("<div>x" * 40_000, "<article>" + "<b>" * 40_000 + STORY, "<li><div>" * 20_000 + "x"):
        start = time.process_time()
        extract(page, np.zeros(6))
        assert time.process_time() - start < 5


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert page_texts(spark, str(tmp_path)).collect() == []
