"""Page text, phrases and hard negatives on small made-up rows, the last two against plain versions."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import hard_negatives, page_text, phrases

TOPICS = "river mill bread market winter school garden bridge letter harbour".split()


def article(i: int) -> str:
    return f"The {TOPICS[i % 10]} of {i} stood open & {TOPICS[i * 7 % 10]} number {i * i} closed"


def page(i: int) -> str:
    """A made-up page whose template has no telling names, with markup left open and a comment by a reader."""
    text = article(i).replace("&", "&amp;")
    return f"""<!DOCTYPE html><html><head><title>Page {i}</title><style>p {{}}</style></head><body class="with-sidebar">
        <div class="x{i}"><ul><li><a href="/">Start</a><li><a href="/all">All&nbsp;stories</a></ul></div>
        <script>var t = "</p><p>no text</p>";</script><!-- <p>hidden</p> -->
        <div><h1>Story&#32;{i}</h1><p><b>{text}<br>again<p>Last   words
        of story {i}</p></div><div class="comments"><p>Reader {i} likes it</p></div><div>All rights reserved"""


def test_page_text_finds_repeated_parts(spark):
    rows = [(i, f"https://news.example.org/{i}", page(i)) for i in range(40)]
    odd = [(None, None, None), (50, "no address", ""), (51, "http://NEWS.example.org", "plain < text &amp more"),
           (7, "https://news.example.org/7", page(7)), (52, "http://other.example.org/", "<p>a<p>b<div>c</div>d")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = page_text.extract_text(pages.repartition(3)).collect()
    assert len(got) == 45
    texts = {r["page_id"]: r["text"] for r in got}
    for i in range(40):
        assert texts[i] == f"Story {i}\n{article(i)} again\nLast words of story {i}"
    assert texts[None] == texts[50] == ""
    assert texts[51] == "plain < text & more"
    assert texts[52] == "a\nb\nc\nd"
    assert sum(r["page_id"] == 7 for r in got) == 2
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_keeps_an_article_that_a_whole_site_repeats(spark):
    html = "<nav>Menu</nav><article><header><h1>News</h1></header><p>Same words</p></article><footer>End</footer>"
    pages = spark.createDataFrame([(i, "http://mirror.example.org/", html) for i in range(300)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_text(pages).collect()} == {"News\nSame words"}


def plain_phrases(rows, least, top):
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            inside = any(len(q) > len(phrase) and b >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                         for q, b in count.items() if b >= least)
            if len(phrase) > 1 and a >= least and not inside:
                score, k = min((1000 * a * n[lang] // (count[phrase[:k]] * count[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


def test_phrases_equal_plain_counts(spark):
    random = np.random.default_rng(3)
    rows = [(lang, " ".join(TOPICS[i] + "., \t"[j] for i, j in zip(random.geometric(0.4, 80) % 10, random.integers(0, 4, 80) % 7)))
            for lang in ("en", "de", None) for _ in range(12)]
    rows += [("en", "New York is big. new york IS  big")] * 9 + [("en", None), (None, ""), ("xx", " . "), ("en", "é ß " * 400)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("words", F.lit(1)).repartition(4)
    for least, top in ((8, 2000), (3, 5)):
        got = [tuple(r) for r in phrases.find_phrases(docs, least=least, top=top).collect()]
        assert sorted(got) == sorted(plain_phrases(rows, least, top))
    assert phrases.find_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("anchors, vectors", [(512, 8192), (3, 20)])
def test_hard_negatives_equal_full_search(spark, monkeypatch, anchors, vectors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "VECTORS", vectors)
    random = np.random.default_rng(5)
    centres = random.integers(-90, 90, (4, 6))
    rows = [(i, i % 4 if i % 5 else 0, (centres[i % 4] + random.integers(-9, 9, 6)).tolist()) for i in range(120)]
    rows += [(i, 1, rows[1][2]) for i in range(200, 210)]  # equal scores
    known = {i: (label, np.array(v)) for i, label, v in rows}
    odd = [(None, 1, [1] * 6), (301, None, [1] * 6), (302, 1, None), (303, 1, [None] * 6), rows[10], rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("id", F.lit(0))
    got = hard_negatives.mine_hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = []
    for a in (i for i in known if i % 10 == 0):
        scores = sorted((-int(v @ known[a][1]), i) for i, (_, v) in known.items() if i != a)
        for p, positive in [s for s in scores if known[s[1]][0] == known[a][0]][:5]:
            window = [(s, i) for s, i in scores if known[i][0] != known[a][0] and 80 * -p <= 100 * -s <= 100 * -p]
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(window[:5], 1)]
    assert want and sorted(tuple(r) for r in got) == sorted(want)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
