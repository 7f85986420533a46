"""Operators on texts against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import (decontaminate, licenses, near_duplicates, ngram_trie, token_files, toxicity, url_filter,
                         weak_quality, word_bpe)

SPACED = r"[^\x20\x09-\x0D]+"
WORDS = "the river ran past old mills where people ground corn and sold bread to travellers every single morning".split()


def prose(seed: int, n: int) -> str:
    picks = np.random.default_rng(seed).integers(0, len(WORDS), n)
    return " ".join(f"{WORDS[i]}{k % 7 or ''}" for k, i in enumerate(picks))


LONG = prose(9, 30_000)
TEXTS = [None, "", "  \n\t ", "one", "Été à Zürich, don't! <|endoftext|> ΣΑΣ", prose(1, 200), prose(1, 200), prose(1, 199) + " end",
         prose(2, 60), LONG, "x" * 5000, "\n".join([prose(3, 9)] * 6), "a b a b a b a b a b a b a b a b a b a b a b a b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids, texts, and columns whose names the operators use themselves."""
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, score string").repartition(3)


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_empty_tables(docs, spark, scratch):
    none = docs.limit(0)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.train_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))
    for result in (weak_quality.judge_quality(none), near_duplicates.group_near_duplicates(none),
                   ngram_trie.score_texts(none, F.lit(False)), decontaminate.find_passages(none, items),
                   word_bpe.encode_texts(none, vocabulary), toxicity.score_toxicity(none, model),
                   licenses.scan_licenses(none, licenses.known_licenses(spark))):
        assert result.count() == 0
    assert decontaminate.find_passages(docs, items).where("n_hit > 0").count() == 0


def test_quality_counts(docs):
    for i, row in by_id(weak_quality.judge_quality(docs)).items():
        text = TEXTS[i] or ""
        words = re.findall(SPACED, text)
        grams = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = {g for g, n in Counter(grams).items() if n > 1}
        inside = {k + j for k, g in enumerate(grams) if g in often for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicates_are_those_of_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(SPACED, small(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if c == old else c for k, c in component.items()}
    rows = by_id(near_duplicates.group_near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {
        i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("broadcast", [decontaminate.BROADCAST_WINDOWS, 0])
def test_passages_are_found_and_cut(docs, spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(t))
    items = [(1, " ".join(split(TEXTS[5])[20:45]).upper()), (2, "Zürich"), (3, None), (4, ""), (5, prose(77, 40))]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = by_id(decontaminate.find_passages(docs, table))
    cut = by_id(decontaminate.remove_passages(docs, table))
    for i, text in enumerate(TEXTS):
        words, hit, held = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(10, len(passage))
            grams = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in grams:
                    hit |= set(range(k, k + size))
                    held.add(str(item))
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(words), len(hit), sorted(held))
        assert split(cut[i].text) == [w for k, w in enumerate(words) if k not in hit]
        assert hit or cut[i].text == text


def test_passages_of_one_text_leave_others_with_its_id_alone(spark):
    leaked, clean = prose(5, 30), prose(6, 30)
    rows = [(i, text) for i in (1, None) for text in (leaked, clean, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    assert sorted(r.n_hit for r in decontaminate.find_passages(docs, items).collect()) == [0, 0, 0, 0, 30, 30]
    cut = decontaminate.remove_passages(docs, items).collect()
    assert sorted((r.doc_id or 0, r.text == clean) for r in cut) == [
        (0, False), (0, True), (0, True), (1, False), (1, True), (1, True)]
    assert decontaminate.remove_passages(docs, items, drop_documents=True).count() == 4


def test_word_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    rows, digests = by_id(word_bpe.encode_texts(docs, path, lexicon_words=20)), by_id(word_bpe.encoding_digests(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_token_files_round_trip(docs, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, f"{scratch}/tokens", path)
    rows, start = by_id(token_files.read_token_files(files)), 0
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.read_documents(files, [4, 7, 99])
    assert sorted(found) == [4, 7] and found[4][-1] == 0


def test_language_model(docs):
    rows = by_id(ngram_trie.score_texts(docs, F.col("doc_id") == 6, chunk_text=50_000))
    tokens = {i: [*re.findall(SPACED, small(t)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, t in tokens.items() if i != 6 for w in t)
    n, v = counts.total(), len(counts)
    for i, row in rows.items():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), n)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[i]))
    assert rows[6].score > 0.5 * rows[6].base_score  # a copy of a learned text is easy to predict


def test_trie_finds_what_it_holds():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 46, 5000))
    counts = np.arange(1, len(keys) + 1)
    trie = ngram_trie.Trie(keys, counts)
    level = ngram_trie.LEVELS[trie.find(keys)]
    assert (level <= counts).all() and (level * 1.15 > counts).all() and not trie.find(keys + 1).any()


def test_toxicity_sees_through_changes(spark):
    """The insults are invented words."""
    insults = ["blorgface", "snivelwit"]
    rows = [(i, f"{prose(i, 30)} {insults[i % 2]} {prose(i + 500, 30)}" if i % 4 < 2 else prose(i, 60), int(i % 4 < 2))
            for i in range(160)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(labelled, labelled)
    tests = ["you blorgface", "you b-l.o-r-g-f.a.c.e", "you s n i v e l w i t", "you sniveelwit", prose(999, 80), "", None]
    scored = by_id(toxicity.score_toxicity(spark.createDataFrame([*enumerate(tests)], "doc_id long, text string"), model))
    assert [scored[i].predicted for i in range(7)] == [1, 1, 1, 1, 0, 0, 0]


def test_licences(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").orderBy(F.desc(F.length("text"))).first().text
    texts = [mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Someone"), " ".join(mit.split("\n")[4:]),
             "Some words.\n-- Released under the MIT Licence! --", None, ""]
    rows = by_id(licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), known))
    assert [rows[i].license_id for i in range(5)] == ["MIT", None, None, None, None]
    assert [rows[i].notices for i in (2, 3, 4)] == [["MIT"], [], []]


def test_urls(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "https://cheap-pills.org/en": ("cheap-pills.org", "/en", None, "block"),
        "https://cheap.org/cheap": ("cheap.org", "/cheap", None, "allow"),
        "https://spam.org#a": ("spam.org", "", None, "block"), "https://spammer.org": ("spammer.org", "", None, "allow"),
        "/only/a/path": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in cases], "url string, rule string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_one_large_bucket_of_different_near_copies(spark):
    """Texts of one family that drift apart, so that most pairs in a bucket are no links."""
    random, words = np.random.default_rng(4), [f"w{i}" for i in range(300)]
    texts = []
    for i in range(250):
        words[random.integers(0, 300)] = f"n{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    links = [(a, b) for a in range(250) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) < 250 * 249 // 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: r.component_id for i, r in by_id(near_duplicates.group_near_duplicates(docs)).items()}
    assert sum(found[a] == found[b] for a, b in links) >= 0.9 * len(links)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5000])
def test_no_link_is_lost_in_large_groups_of_near_copies(spark, monkeypatch, block):
    """Made-up copies: 200 are close to one text only, 100 to their neighbours only."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, source = np.random.default_rng(5), prose(51, 200).split()
    texts = []
    for i in range(200):
        words = list(source)
        for k in rng.choice(39, 5, replace=False).tolist():
            words[5 * k + 2] = f"changed{i}at{k}"
        texts.append(" ".join(words))
    texts.insert(120, " ".join(source))
    words = prose(52, 200).split()
    for i in rng.permutation(100).tolist():
        texts.append(" ".join(w if (k * 37 + 2 * i) % 200 < 188 else f"new{(k * 37 + 2 * i) // 200}at{k}"
                              for k, w in enumerate(words)))
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    assert component[:201] == [0] * 201 and len(set(component)) > 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.group_near_duplicates(docs))
    assert [found[i].component_id for i in range(len(texts))] == component


def test_near_duplicates_and_token_files_with_missing_and_repeated_ids(spark, scratch):
    same, close, other = prose(21, 200), prose(21, 199) + " end", prose(22, 80)
    rows = [(None, same), (7, same), (9, close), (9, other), (None, other), (3, None), (None, "alone in the world today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(0, 197, 7), (7, 197, 7), (9, 197, 7), (9, 77, 9), (0, 77, 9), (3, 0, 3), (0, 2, None)], key=str)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"{scratch}/tokens", vocabulary)
    read = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, None, None, 3, 7, 9, 9]
