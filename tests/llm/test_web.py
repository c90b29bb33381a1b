"""URL rules, web archives, exact search and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from corpuslog.llm import exact_search, spot_signatures, url_filter, warc

URLS = [
    None, "", "no scheme", "http://", "http://org", "https://EXAMPLE.org/es/1", "http://a.b.example.org/en/12?x=/es/", "http://notexample.org/es/",
    "http://example.com/fr/://x", "http://example.com/de/#a", "http://x.net/", "ftp://example.org?/es/", "http://example.org/en/\n2", "http://org/",
]


@pytest.mark.parametrize("characters", [10**6, 0])
def test_longest_rule_wins(spark, characters):
    rules = [*url_filter.PAGE_RULES, ("block", "net"), ("allow", "example.org/en/12"), ("block", "example.org/en/12")]
    table = spark.createDataFrame([(k, url, "x") for k, url in enumerate(URLS * 2)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(table, rules, trie_characters=characters).collect()
    for r in rows:
        url = URLS[r.page_id % len(URLS)] or ""
        rest = url.partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fitting = [(len(rule), rule, verdict) for verdict, rule in rules
                   if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("".join(rule.partition("/")[1:]))]
        expected = max(fitting, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *expected[1:])
    assert len(rows) == len(table.collect())


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    rng = random.Random(3)
    long = ["".join(rng.choice("<p>äbc \r\n") for _ in range(1500)) for _ in range(4)]
    html = [None, "", "short", "short", *long, *long[:2], long[0], *(f"<html>{k} {'text ' * k}</html>" for k in range(60))]
    table = spark.createDataFrame([(k, None if k % 7 == 0 else f"http://x.org/{k} é\n", text) for k, text in enumerate(html)] + [(None, "u", long[0])],
                                  "page_id long, url string, html string")
    warc.write_archives(table.repartition(3), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert len(rows) == len(html) + 1
    last = {text: k for k, text in enumerate(html)}
    for r in rows:
        raw = ((html[r.page_id] if r.page_id is not None else long[0]) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        first = last[html[r.page_id]] if r.page_id is not None and len(raw) >= 1000 else r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == raw


def test_a_damaged_archive_is_refused(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "u", "text" * 500)], "page_id long, url string, html string"), str(tmp_path / "w"))
    (file,) = (tmp_path / "w").glob("part-*")
    raw = file.read_bytes()
    assert len(list(warc.records(memoryview(raw)))) == 1
    with pytest.raises(ValueError):
        list(warc.records(memoryview(raw[:-20])))


@pytest.mark.parametrize("block", [8192, 60])
def test_search_finds_the_exact_best(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 16))
    vectors[100:220] = vectors[100]
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [float("nan")] * 16, ""), (902, [None] * 16, ""), (None, [1.0] * 16, ""), (950, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found: dict[int, list] = {}
    for r in sorted(exact_search.top_k(table, table.where("vec_id % 50 = 0")).collect(), key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * vectors).astype(int)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = sorted((k for k in range(400) if k != query), key=lambda k: (-scores[k], k))[:5]
        assert found.pop(query) == [(k, scores[k]) for k in best]
    assert not found


def test_fingerprints_cover_texts_without_common_words():
    words = [f"cell{k}" for k in range(90)]
    whole = spot_signatures.signatures(" ".join(words))
    for place in (2, 45, 89):
        changed = spot_signatures.signatures(" ".join([*words[:place], "other", *words[place + 1 :]]))
        assert 0.5 < spot_signatures.likeness(whole, changed) < 1
    assert spot_signatures.likeness(whole, spot_signatures.signatures(" ".join(words[:45] + words[:0:-1]))) < 0.8
    thin = [spot_signatures.signatures("the " + " ".join(words[:40]) + end) for end in (" of one", " of one two three")]
    assert spot_signatures.likeness(*thin) < 1


def test_fingerprints_follow_the_text(spark):
    text = "The cat sat on the mat and the dog ran to the big house by the river with a friend"
    other = "Die Katze lag auf dem Dach und der Hund lief in das Haus"
    rows = [(1, text, text.upper(), other), (2, text, text[:40] + other, ""), (3, None, "", "..."), (4, "of the", "of the", "to")]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    found = {r.doc_id: r for r in spot_signatures.compare_texts(table, "text", ["edited", "next"]).collect()}
    assert found[1].near_edited == 1 and found[1].near_next == 0 and found[1].fingerprint == found[1].edited_fingerprint
    assert 0 < found[2].near_edited < 1 and found[2].near_next == 0
    assert (found[3].fingerprint, found[3].near_edited, found[3].near_next) == ("", 1, 0)
    assert found[4].near_edited == 1 and found[4].near_next == 0


def test_dictionary_does_not_depend_on_partitions(spark):
    rows = [(n % 900 if n % 7 else None, f"<html><body>{'page about number ' * 9}{n % 900}{n * n}</body></html>") for n in range(1800)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    dictionaries = {warc.train_dictionary(pages.repartition(parts)) for parts in (2, 64)}
    assert len(dictionaries) == 1 and dictionaries != {b""} and warc.train_dictionary(pages.limit(0)) == b""
