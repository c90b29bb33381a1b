"""Wiki jobs against brute-force single-process versions on the generated dumps."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from corpuslog.plans import wiki
from tests import wiki_bruteforce as ref


@pytest.fixture(scope="module", params=["sf001", "odd"])
def dump(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = spark.read.parquet(f"{folder}/wiki_pages.parquet").toPandas()
    parsed = [(off, ref.parse(x)) for off, x in zip(rows.page_offset, rows.page_xml)]
    return folder, parsed


def test_read_wiki_pages_marks_malformed_pages(spark, dump):
    folder, parsed = dump
    got = {r.page_offset: r for r in wiki.read_wiki_pages_query(spark, folder).collect()}
    stored = {r.page_offset: r.page_xml for r in spark.read.parquet(f"{folder}/wiki_pages.parquet").collect()}
    assert len(got) == len(parsed)
    for off, p in parsed:
        row = got[off]
        if p is None:
            assert row._corrupt_record == stored[off]
            assert row.title is row.id is row.revision is None
        else:
            assert row._corrupt_record is None
            assert (row.title, row.id, row.revision.id, row.revision.timestamp, row.revision.text) == (
                p["title"], p["id"], p["rev_id"], p["timestamp"], p["text"])


def test_wiki_infoboxes(spark, dump):
    folder, parsed = dump
    want = Counter(
        (p["id"], p["title"], ref.infobox(p["text"]))
        for _, p in parsed if ref.is_article(p) and ref.infobox(p["text"]) is not None
    )
    got = Counter(tuple(r) for r in wiki.wiki_infoboxes_query(spark, folder).collect())
    assert got == want and len(want) > 0


def test_extract_infobox_and_articles(spark, dump):
    folder, parsed = dump
    want = {off: ref.infobox(p["text"]) for off, p in parsed if p is not None}
    got = {r.page_offset: r.infobox for r in wiki.extract_infobox_query(spark, folder).collect()}
    assert got == want
    arts = {(off, p["id"], p["title"]) for off, p in parsed if ref.is_article(p)}
    assert {tuple(r) for r in wiki.article_pages_query(spark, folder).collect()} == arts


def test_infobox_fields(spark, dump):
    folder, parsed = dump
    want = []
    for off, p in parsed:
        box = ref.infobox(p["text"]) if ref.is_article(p) else None
        if box is None:
            continue
        pieces = ref.split_top(box[2:-2])
        kind = pieces[0].strip()
        kind = kind[len("Infobox"):].strip() if kind.startswith("Infobox") else kind
        for i, piece in enumerate(pieces[1:], start=1):
            if "=" in piece:
                k, v = piece.split("=", 1)
                want.append((off, p["id"], kind, i, k.strip(), v.strip()))
    got = [tuple(r) for r in wiki.infobox_fields_query(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_category_members(spark, dump):
    import re

    folder, parsed = dump
    members = defaultdict(set)
    for _, p in parsed:
        if ref.is_article(p):
            for c in re.findall(r"\[\[Category:([^\[\]|]*)(?:\|[^\[\]]*)?\]\]", p["text"]):
                members[c.strip()].add(p["id"])
    want = {c: len(ids) for c, ids in members.items()}
    got = {r.category: r.pages for r in wiki.category_members_query(spark, folder).collect()}
    assert got == want


def test_redirect_targets(spark, dump):
    folder, parsed = dump
    newest = {}
    for off, p in parsed:
        if p is None or p["title"] is None:
            continue
        t = ref.redirect_target(p["text"])
        if t is None:
            continue
        rev = int(p["rev_id"]) if (p["rev_id"] or "").isdigit() else -1
        if p["title"] not in newest or (rev, off) > newest[p["title"]][0]:
            newest[p["title"]] = ((rev, off), t)
    target = {k: v[1] for k, v in newest.items()}
    want = {}
    for title in target:
        seen, cur, hops = {title}, target[title], 1
        while cur in target and cur not in seen:
            seen.add(cur)
            cur, hops = target[cur], hops + 1
        want[title] = (None, True) if cur in target else (cur, False)
        if cur not in target:
            want[title] = (cur, False, hops)
    got = {r.title: r for r in wiki.redirect_targets_query(spark, folder).collect()}
    assert set(got) == set(want)
    for title, w in want.items():
        r = got[title]
        if w[1]:
            assert r.cyclic and r.final_target is None
        else:
            assert (r.final_target, r.cyclic, r.hops) == w


def test_link_pagerank_and_components(spark, dump):
    folder, parsed = dump
    nodes, edges = ref.link_graph([p for _, p in parsed])
    want_rank = ref.pagerank(nodes, edges)
    got_rank = {r.title: r.rank for r in wiki.link_pagerank_query(spark, folder).collect()}
    assert set(got_rank) == set(want_rank)
    assert all(math.isclose(got_rank[t], want_rank[t], rel_tol=0.01) for t in want_rank)
    assert math.isclose(sum(got_rank.values()), 1.0, rel_tol=1e-6)
    want_comp = ref.components(nodes, edges)
    got_comp = {r.title: (r.component, r.size) for r in wiki.link_components_query(spark, folder).collect()}
    assert got_comp == want_comp


def test_current_pages_merge_keeps_newest_revision(spark, dump):
    folder, parsed = dump
    best = {}
    for _, p in parsed:
        if p is None or p["id"] is None or not (p["rev_id"] or "").strip().isdigit():
            continue
        rev = int(p["rev_id"])
        if p["id"] not in best or rev > best[p["id"]][0]:
            best[p["id"]] = (rev, p["title"])
    got = {r.page_id: (r.revision_id, r.title) for r in wiki.current_pages_merge_query(spark, folder).collect()}
    assert got == best


def test_infobox_type_counts(spark, dump):
    import re

    folder, parsed = dump
    want = Counter()
    for _, p in parsed:
        box = ref.infobox(p["text"]) if ref.is_article(p) else None
        if box is not None:
            want[re.match(r"(?s)\{\{Infobox(.*?)(\||\n|\}\}|$)", box).group(1).strip()] += 1
    got = {r.infobox_type: r.pages for r in wiki.infobox_type_counts_query(spark, folder).collect()}
    assert got == dict(want)


def test_read_dump_pages_from_an_export_file(spark, tmp_path):
    # Made-up export: site info, three pages, the second one malformed.
    dump = (
        '<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">\n'
        "  <siteinfo><sitename>Test</sitename></siteinfo>\n"
        "  <page>\n    <title>A &amp; B</title><ns>0</ns><id>1</id>\n"
        '    <revision><id>10</id><timestamp>t</timestamp><text xml:space="preserve">{{Infobox x}}</text></revision>\n'
        "  </page>\n"
        "  <page><title>Bad & <x></title><id>2</id></page>\n"
        "  <page><title>Last</title><ns>0</ns><id>3</id>"
        "<revision><id>30</id><timestamp>t</timestamp><text>y</text></revision></page>\n"
        "</mediawiki>\n"
    )
    (tmp_path / "dump.xml").write_text(dump, encoding="utf-8")
    from corpuslog.sources import wiki as X

    elements = X.read_dump_pages(spark, str(tmp_path / "dump.xml"))
    boxes = wiki.wiki_infoboxes(X.pages(elements)).collect()
    assert [(r.page_id, r.title, r.infobox) for r in boxes] == [("1", "A & B", "{{Infobox x}}")]
    parsed = X.pages(elements, keep=()).collect()
    assert len(parsed) == 3
    good = sorted((r.title, r.id) for r in parsed if r._corrupt_record is None)
    assert good == [("A & B", "1"), ("Last", "3")]


def test_a_page_malformed_in_its_text_has_no_fields(spark):
    # Made-up pages: outer spaces belong to the text; the second breaks off inside its text.
    rows = [
        (1, " <page><title>A</title><id>1</id><revision><id>x1</id><text>  #REDIRECT [[B]] </text></revision></page>\n"),
        (2, "<page><title>C</title><id>2</id><revision><id>5</id><text>a < b & c</text></revision></page>"),
    ]
    from corpuslog.sources import wiki as X

    pages = X.pages(spark.createDataFrame(rows, "page_offset long, page_xml string"))
    good, bad = sorted(pages.collect(), key=lambda r: r.page_offset)
    assert good.revision.text == "  #REDIRECT [[B]] " and good._corrupt_record is None
    assert (bad.title, bad.ns, bad.id, bad.revision, bad._corrupt_record) == (None, None, None, None, rows[1][1])
    assert [(r.title, r.final_target) for r in wiki.redirect_targets(pages).collect()] == [("A", "B")]
    plan = wiki.wiki_infoboxes(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") == 1


def test_infobox_field_coverage(spark, dump):
    folder, parsed = dump
    keys_by_type, pages_by_type = {}, Counter()
    for off, p in parsed:
        box = ref.infobox(p["text"]) if ref.is_article(p) else None
        if box is None:
            continue
        pieces = ref.split_top(box[2:-2])
        kind = pieces[0].strip()
        kind = kind[len("Infobox"):].strip() if kind.startswith("Infobox") else kind
        pages_by_type[kind] += 1
        for piece in pieces[1:]:
            if "=" in piece:
                keys_by_type.setdefault((kind, piece.split("=", 1)[0].strip()), set()).add(off)
    want = {(t, k): (len(offs), pages_by_type[t]) for (t, k), offs in keys_by_type.items()}
    got = {(r.infobox_type, r.key): (r.pages, r.type_pages) for r in wiki.infobox_field_coverage_query(spark, folder).collect()}
    assert got == want


def test_wanted_pages(spark, dump):
    import re

    folder, parsed = dump
    titles = {p["title"] for _, p in parsed if p and p["title"] is not None}
    asked = defaultdict(set)
    for _, p in parsed:
        if p and p["title"] is not None and p["ns"] == "0" and ref.redirect_target(p["text"]) is None:
            for link in re.findall(r"\[\[([^\[\]]*)\]\]", p["text"] or ""):
                target = re.split(r"[|#]", link)[0].strip()
                if target and not target.startswith("Category:") and target not in titles:
                    asked[target].add(p["title"])
    got = {r.title: r.pages for r in wiki.wanted_pages_query(spark, folder).collect()}
    assert got == {title: len(pages) for title, pages in asked.items()}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_current_copies_decide_redirects(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    newest = {}
    for row in spark.read.parquet(f"{folder}/wiki_revisions.parquet").collect():
        p = ref.parse(row.page_xml)
        if p and p["title"] is not None:
            number = (p["rev_id"] or "").strip()
            order = (int(number) if number.isdigit() else -1, row.page_offset)
            newest[p["title"]] = max(newest.get(p["title"], ((-2, 0), None)), (order, ref.redirect_target(p["text"])), key=lambda x: x[0])
    target = {title: t for title, (_, t) in newest.items() if t is not None}
    want = {}
    for title in target:
        seen, at = [title], target[title]
        while at in target and at not in seen:
            seen.append(at)
            at = target[at]
        want[title] = (None, None, True) if at in seen else (at, len(seen), False)
    got = {r.title: (r.final_target, r.hops, r.cyclic) for r in wiki.redirect_targets_current_query(spark, folder).collect()}
    assert got == want and want


def test_personalized_pagerank_solves_its_equation(spark):
    from corpuslog.operators import graph

    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("b", "d"), ("e", "a"), ("a", "d"), ("f", "e")]  # d has no links
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    links = spark.createDataFrame(edges, "src string, dst string")
    ranks = lambda *restart: {r.node: r["rank"] for r in graph.personalized_pagerank(
        nodes, links, spark.createDataFrame([(n,) for n in restart], "node string")).collect()}
    out = Counter(a for a, _ in edges)
    want = dict.fromkeys("abcdef", 0.0) | {"a": 0.5, "c": 0.5}
    for _ in range(400):
        lost = sum(r for n, r in want.items() if n not in out)
        want = {n: (0.15 + 0.85 * lost) * (n in "ac") / 2 + 0.85 * sum(want[a] / out[a] for a, b in edges if b == n) for n in want}
    got = ranks("a", "c", "nowhere")
    assert all(math.isclose(got[n], want[n], abs_tol=1e-9) for n in want) and got["e"] == got["f"] == 0
    assert ranks("nowhere") == {}
    even = {r.node: r["rank"] for r in graph.pagerank(nodes, links).collect()}
    assert all(math.isclose(r, even[n], rel_tol=0.01) for n, r in ranks(*"abcdef").items())
