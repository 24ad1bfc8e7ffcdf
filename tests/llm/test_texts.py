"""Text operators against brute force, the tokenizer libraries and held-out labels, on small tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from inflight.llm import (
    bpe, components, decontamination, exact_dedup, language, main_text, near_dedup, substring_dedup, suffix_dedup,
    token_counts, toxicity,
)
from inflight.llm.repeats import with_key
from inflight.llm.texts import Scratch

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, label long, row int"
SPACE = r"[\x20\x09-\x0D]"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentences(seed: int, n: int) -> list[str]:
    """Invented words with a skewed frequency."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    return [words[int(300 * rng.random() ** 2)] for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, and texts made up to be difficult."""
    base = sentences(1, 400)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (5, 60, 130, 200)]
    passage = " ".join(sentences(2, 60))
    shared = [" ".join(sentences(s, 50)) + " " + passage + " " + " ".join(sentences(s + 50, 50)) for s in range(10, 16)]
    return [
        " ".join(base), " ".join(base), "  " + "\t".join(base) + "\n", *near, *shared, None, None, "", " \n ", "one", "One", "a b",
        "A  b", "a a a a", "la " * 300, "é" * 500, "x" * 9000, "Çà et là — ça!  　 été\x1c 😀", " ".join(sentences(99, 30_000)),
        "the end <|endoftext|> no", "12 34!!",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts, with columns whose names operators use themselves, a repeated row and a null id."""
    rows = [(i, text, None, "s", None, "x", 1, 2) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None, None)], COLUMNS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def table(docs) -> list[tuple[int | None, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_exact_duplicates(docs, empty):
    rows = table(docs)
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[re.sub(SPACE, "", text)].append((-len(text), i is None, i))
    want = sorted(
        ((i, min(g)[2], len(g), i == min(g)[2], hashlib.sha256(key.encode()).hexdigest())
         for i, key, g in ((i, re.sub(SPACE, "", t), groups[re.sub(SPACE, "", t)]) for i, t in rows)), key=str)
    for heavy in (2, 1024):
        assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, heavy=heavy).collect()), key=str) == want
    assert exact_dedup.exact_duplicates(empty).collect() == []
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def brute_components(rows, shingle, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = set(zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if i is not None], 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("shingle, part", [(2, 1 << 18), (5, 1 << 18), (2, 700)])
def test_near_duplicates(docs, monkeypatch, shingle, part):
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part)
    found = near_dedup.near_duplicates(docs, shingle).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(table(docs), shingle, 80)


def test_chain_of_near_duplicates_across_parts(spark, monkeypatch):
    """Texts are similar to their neighbours only, and meet nowhere but at the first one, in two parts."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 200)
    monkeypatch.setattr(near_dedup, "_BAND_FACTORS", np.zeros(near_dedup.BAND_SIZE, np.uint64))  # one bucket for all
    parts = collections.defaultdict(list)
    for r in spark.range(1, 50).selectExpr("id", "pmod(xxhash64(id), 2) AS part").collect():
        parts[r.part].append(r.id)
    chain = [0, parts[0][0], parts[1][1], parts[1][0]]
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(words[8 * n : 8 * n + 90])) for n, i in enumerate(chain)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(chain, 0)


def test_a_visit_repeats_a_family_once(spark, monkeypatch):
    """Rows that are compared grow with a family, not with its square, if one member is unlike the others."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 1000)
    monkeypatch.setattr(near_dedup, "_BAND_FACTORS", np.zeros(near_dedup.BAND_SIZE, np.uint64))  # one bucket for all
    base, moved = sentences(3, 200), []
    compare = near_dedup._compare

    def counted(seats, *args):
        moved.append(seats.count())
        return compare(seats, *args)

    monkeypatch.setattr(near_dedup, "_compare", counted)
    for n in (50, 100):
        rows = [(i, " ".join([*base, f"copy{i}"])) for i in range(n)] + [(1000, " ".join(sentences(4, 200)))]
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
        assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(n), 0) | {1000: 1000}
        assert moved[-1] <= 1.5 * n


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.near_duplicates(empty).collect() == []


def test_similarity_estimate():
    rng = np.random.default_rng(5)
    for common in (2000, 4000, 8000):
        pool = rng.integers(0, 2**63, 20_000 - common).astype(np.uint64)
        one, two = np.unique(pool[:10_000]), np.unique(pool[10_000 - common :])
        estimate = near_dedup.estimated_similarity(
            near_dedup.registers(one), len(one), near_dedup.registers(two)[None], np.array([len(two)])
        )[0]
        assert abs(estimate - common / (20_000 - common)) < 0.2


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (105, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 105: 100}


def test_components_that_are_stars_need_no_round(spark, monkeypatch):
    rounds, downward = [], components._downward
    monkeypatch.setattr(components, "_downward", lambda edges: rounds.append(1) or downward(edges))
    found = components.connected_components(spark.createDataFrame([(3, 1), (1, 2), (9, 8)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    assert len(rounds) == 1


def covered(sequences, window):
    """Brute force: which symbols lie in a window that starts in two places or more."""
    keys = [[s[i : i + window] for i in range(len(s) - window + 1)] for s in sequences]
    times = collections.Counter(k for ks in keys for k in ks)
    for s, ks in zip(sequences, keys):
        gone = np.zeros(len(s) + 1, dtype=bool)
        for i, k in enumerate(ks):
            gone[i : i + window] |= times[k] > 1
        yield gone[:-1]


def test_repeated_passages(docs, empty):
    rows = table(docs)
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t)) for _, t in rows]
    want = sorted((str(i), len(w), int(g.sum()), " ".join(x for x, y in zip(w, g) if not y)) for (i, _), w, g in zip(rows, words, covered(words, 35)))
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == want
    assert substring_dedup.remove_repeated_passages(empty).collect() == []


def test_paths_are_compacted_where_they_do_not_branch(spark):
    # Made-up pieces: 1 to 11 in a row; 12 leads to 13, which also occurs without it; 14 stands alone.
    pieces = [(i, 2, i, i + 1 if i < 11 else None) for i in range(1, 12)] + [(12, 2, 5, 13), (13, 3, 7, None), (14, 4, 1, None)]
    paths = substring_dedup.compact_paths(spark.createDataFrame(pieces, "label long, times long, edges int, next long"), Scratch(spark))
    assert sorted(map(tuple, paths.collect())) == [(1, 2, 66), (12, 2, 5), (13, 3, 7), (14, 4, 1)]


def test_passages_are_confirmed_by_their_words(spark):
    docs = with_key(spark.createDataFrame([(1, "a b  c d"), (2, "x a\tb c"), (3, "a b d")], "doc_id long, text string"))
    spans = spark.createDataFrame([(1, 0, 3), (2, 1, 4), (3, 0, 3)], "doc_id long, first int, end int")
    passages = docs.join(spans, "doc_id").select("doc", "first", "end")
    found = substring_dedup.confirmed(docs, passages, Scratch(spark)).collect()
    assert sorted((r.doc.id, r.first, r.end) for r in found) == [(1, 0, 3), (2, 1, 4)]


def test_repeated_strings(docs, empty):
    rows = [(i, t.encode()) for i, t in table(docs)]
    want = []
    for (i, t), g in zip(rows, covered([t for _, t in rows], 200)):
        stretches = int(np.count_nonzero(np.diff(np.concatenate([[0], g])) == 1))
        want.append((str(i), len(t), int(g.sum()), stretches, bytes(np.frombuffer(t, np.uint8)[~g])))
    found = suffix_dedup.remove_repeated_strings(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)
    assert suffix_dedup.remove_repeated_strings(empty).collect() == []


def test_encoding_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    encoded = bpe.encode_documents(docs, vocabulary()).collect()
    digests = bpe.encoding_digests(docs, vocabulary()).collect()
    counts = token_counts.token_counts(docs, vocabulary()).collect()
    by_id = {r.doc_id: r.text or "" for r in encoded}
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in by_id.items()}
    assert all(r.token_ids == ids[r.doc_id] and r.decodes and r.n_tokens == len(r.token_ids) for r in encoded)
    for r in digests:
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest()
        text = tokenizer.decode(ids[r.doc_id], skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for r in counts:
        assert (r.n_bytes, r.n_tokens) == (len(by_id[r.doc_id].encode()), len(ids[r.doc_id]))
        assert r.over_limit == (r.n_tokens > 512)
    assert bpe.encode_documents(empty, vocabulary()).collect() == token_counts.token_counts(empty, vocabulary()).collect() == []


def test_random_text_encodes_as_the_library_does():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    parts = ["a", "the", "The", " ", "  ", "\n", " ", " ", "\x85", "é", "中文", "😀", "1", "²", "'s", "'ll", "!!", "<|endoftext|>", "-", "tion", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    encoder, tokenizer = bpe.BytePairEncoder(open(vocabulary(), "rb").read()), Tokenizer.from_file(vocabulary())
    for text, ids in zip(texts, encoder.encode_batch(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sentencepiece_counts(docs):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=model)
    for r in docs.select("text", token_counts.count_tokens(model).alias("n")).collect():
        assert r.n == len(processor.encode(r.text or ""))


@pytest.mark.parametrize("index_items", [1024, 1])
def test_leaks(spark, docs, empty, monkeypatch, index_items):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", index_items)
    # Made-up benchmark items: questions with their answers.
    items = [(i, " ".join(sentences(500 + i, 20 + i)) + ". " + " ".join(sentences(900 + i, 8)) + ".") for i in range(40)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "a b")], "item_id long, text string")
    rows = [
        (1, " ".join(sentences(7, 500)) + " " + items[3][1] + " " + " ".join(sentences(8, 300))),
        (2, items[5][1].upper() + "!! " + items[30][1]),
        (3, items[7][1].split(".")[0] + " " + " ".join(sentences(9, 90))),  # the question without its answer
        (4, " ".join(sentences(10, 2000))),
        (5, None),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(texts, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (2, 5), (2, 30)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(texts, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(texts, benchmark.limit(0)).collect() == []
    assert decontamination.find_leaks(empty, benchmark).collect() == []
    assert decontamination.drop_leaks(docs, benchmark).columns == docs.columns


@pytest.mark.parametrize("index_items", [1024, 1])
def test_short_items_leak_as_a_whole(spark, monkeypatch, index_items):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", index_items)
    # Made-up benchmark items of one to four words, and one without any.
    items = [(1, "Paris."), (2, "blue whale"), (3, "Who wrote it? Homer."), (4, "?!"), (5, " ".join(sentences(500, 20)))]
    rows = [
        (1, "they say: who wrote it -- HOMER, of course"), (2, "it wrote who homer, and who wrote it"), (3, "a whale, blue"),
        (4, " ".join(sentences(7, 200)) + " a blue whale near Paris"), (5, "?!"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (4, 1), (4, 2)]


def test_leaks_are_the_same_from_an_index_and_from_tables(spark, monkeypatch):
    # Made-up benchmark items; the texts hold parts of them.
    items = [(i, " ".join(sentences(500 + i, 20 + i)) + ".") for i in range(40)]
    texts = spark.createDataFrame([(i, " ".join(t.split()[: 16 + i])) for i, t in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (1024, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        rows = decontamination.find_leaks(texts, benchmark).collect()
        found.append({(r.doc_id, r.item_id): r.score for r in rows})
    assert found[0] and found[1] == pytest.approx(found[0])


def test_language(spark, docs, mid_dir, empty):
    rows = language.document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    held_out = rows.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    samples = language.language_samples(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    found = {r.text: r.found for r in docs.select("text", language.identify_language(samples).alias("found")).collect()}
    assert all(found[t].lang == "und" and found[t].rejected for t in (None, "", " \n ", "12 34!!"))
    assert language.language_samples(empty) == {}
    assert {r.found.lang for r in docs.select(language.identify_language({}).alias("found")).collect()} == {"und"}
    assert language.keep_known_languages(docs, samples).columns == docs.columns


def test_toxicity(spark):
    # Made-up texts: the toxic ones hold one of three marker words.
    rng = random.Random(3)
    texts, toxic = [], []
    for i in range(600):
        words = sentences(i % 7 + 40, 150)
        rng.shuffle(words)
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            words[rng.randrange(150)] = rng.choice(["grubbish", "vilefoul", "nastwort"])
        texts.append(" ".join(words))
    truth = np.array(toxic, np.float32)
    model = toxicity.train(texts[:450], truth[:450], 0.25)
    scores = model.score(pa.array([*texts[450:], None, "", "  "], pa.string()))
    assert ((scores[:150] >= 0.5) == truth[450:]).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all() and len(set(scores[150:])) == 1
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(spark.createDataFrame([(1, "a")], "doc_id long, text string"), labels) == 0.0


def test_main_text(spark, small_dir):
    page = (
        '<html><head><title>t</title></head><body><div class="cookie-notice">We use cookies. Accept all of them now please.</div>'
        '<header><a href="/">Home</a> Site</header><div id="content"><h1>Title here</h1><p>First paragraph with <b>bold</b>&nbsp;text &amp; '
        'more words in it, long enough.<p>Second one, &eacute;.</p><script>var a="</p>";</script><div class="comments"><p>Great article, I liked it '
        'very much.</p></div></div><aside><p>Related things to read.</p></aside><form>Name <input></form><footer>(c) me</footer></body'
    )
    weights = main_text.fit_wording(spark.read.parquet(f"{small_dir}/pages.parquet"))
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<nav><a>x</a></nav>",)], "html string")
    found = [r.text for r in pages.select(main_text.main_text(weights).alias("text")).collect()]
    assert found == ["Title here\nFirst paragraph with bold text & more words in it, long enough.\nSecond one, é.", "", "", ""]


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class='sidebar'><p>{}</p></div></div>",
    "<article class='post comments-open'>{}</article><div class='comments'><article class='comment'><p>{}</p></article></div>",
    "<div class='no-sidebar'><article class='comments-open'>{}<section class='comments'><article><p>{}</p></article></section></article></div>",
    "<main class='with-sidebar'>{}<div class='related'><article><p>{}</p></article></div></main>",
    "<html><head><title>Not this</title><meta charset='utf-8'><body><article>{}</article><nav>{}</nav></body></html>",
    "<head><title>Not this</title><div><article>{}</article></div><footer>{}</footer>",
])
def test_main_text_among_layout_names(page):
    text = "The first sentence of a long article, which goes on for a while. And here is the second one."
    assert main_text.extract(page.format(f"<p>{text}</p>", "I liked this one."), np.zeros(6)) == text


def test_minimum_cut():
    rng = random.Random(3)
    for _ in range(200):
        gains = [rng.uniform(-3, 3) for _ in range(rng.randint(1, 8))]
        links = [(a, b, rng.uniform(0, 3)) for a in range(len(gains)) for b in range(a) if rng.random() < 0.5]

        def cost(sides):
            return sum(max(0, -g) if s else max(0, g) for g, s in zip(gains, sides)) + sum(c for a, b, c in links if sides[a] != sides[b])

        best = min(map(cost, itertools.product([False, True], repeat=len(gains))))
        assert abs(cost(main_text.minimum_cut(gains, links)) - best) < 1e-6
