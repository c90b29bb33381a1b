"""Brute-force, single-process versions of the wiki jobs, used as test oracles on small dumps."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict


def parse(page_xml: str):
    try:
        root = ET.fromstring(page_xml.strip())
    except ET.ParseError:
        return None

    def text(node, tag):
        child = node.find(tag) if node is not None else None
        return None if child is None else (child.text or "")

    rev = root.find("revision")
    return {
        "title": text(root, "title"),
        "ns": text(root, "ns"),
        "id": text(root, "id"),
        "rev_id": text(rev, "id"),
        "timestamp": text(rev, "timestamp"),
        "text": text(rev, "text"),
    }


def is_article(p) -> bool:
    return (
        p is not None
        and all(p[k] is not None for k in ("title", "id", "rev_id", "timestamp", "text"))
        and not p["title"].startswith(("Category:", "Template:"))
    )


def infobox(text):
    if text is None:
        return None
    start = text.find("{{Infobox")
    if start < 0:
        return None
    depth, i = 0, start
    while i < len(text):
        two = text[i:i + 2]
        if two == "{{":
            depth += 1
            i += 2
        elif two == "}}":
            depth -= 1
            i += 2
        else:
            i += 1
        if depth == 0:
            return text[start:i]
    return None


def split_top(inner: str) -> list[str]:
    pieces, cur, depth, i = [], [], 0, 0
    while i < len(inner):
        two = inner[i:i + 2]
        if two in ("{{", "[["):
            depth += 1
            cur.append(two)
            i += 2
        elif two in ("}}", "]]"):
            depth = max(depth - 1, 0)
            cur.append(two)
            i += 2
        elif inner[i] == "|" and depth == 0:
            pieces.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(inner[i])
            i += 1
    pieces.append("".join(cur))
    return pieces


def redirect_target(text):
    if text is None:
        return None
    m = re.match(r"(?is)\s*#REDIRECT\s*\[\[(.*?)\]\]", text)
    if not m:
        return None
    return re.match(r"(?s)[^|#]*", m.group(1)).group(0).strip()


def link_graph(parsed):
    nodes, links = set(), defaultdict(set)
    for p in parsed:
        if p is None or p["ns"] != "0" or p["title"] is None:
            continue
        if p["text"] is not None and re.match(r"(?i)\s*#REDIRECT", p["text"]):
            continue
        nodes.add(p["title"])
        for x in re.findall(r"\[\[([^\[\]|]*)(?:\|[^\[\]]*)?\]\]", p["text"] or ""):
            links[p["title"]].add(x.strip())
    edges = {(s, d) for s, ds in links.items() for d in ds if d != s and d in nodes}
    return nodes, edges


def pagerank(nodes, edges, d=0.85, iters=500):
    nodes = sorted(nodes)
    n = len(nodes)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if not out[v])
        nr = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, ts in out.items():
            for t in ts:
                nr[t] += d * r[s] / len(ts)
        r = nr
    return r


def components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        root = min(members)
        for v in members:
            out[v] = (root, len(members))
    return out
