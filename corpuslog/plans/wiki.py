"""Jobs over a MediaWiki XML export: articles, infoboxes, redirects, links and categories.

Input table ``wiki_pages`` (page_offset, page_xml): one raw ``<page>`` element per row, in dump
order.  Pages are parsed element by element (``sources.wiki``), so a malformed page is kept as a
corrupt record and never stops the job.  An *article* is a well-formed page with a title, a page
id, a revision id, a revision timestamp and text, whose title starts neither with 'Category:' nor
with 'Template:'.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions import wikitext as W
from corpuslog.operators import graph as G
from corpuslog.operators.diffs import ADDED, KEPT, REMOVED, piece_diff
from corpuslog.session import materialize, work_path
from corpuslog.sources import wiki as X
from corpuslog.sources.files import read_parquet, read_table

EXCLUDED_PREFIXES = ("Category:", "Template:")


# ---------------------------------------------------------------------------------------------
# Jobs on DataFrames


def well_formed(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("_corrupt_record").isNull())


def article_pages(pages: DataFrame, excluded: tuple[str, ...] = EXCLUDED_PREFIXES) -> DataFrame:
    """Complete article pages: dated, identified, with text, not in an excluded title namespace."""
    cond = (
        F.col("_corrupt_record").isNull()
        & F.col("title").isNotNull()
        & F.col("id").isNotNull()
        & F.col("revision.id").isNotNull()
        & F.col("revision.timestamp").isNotNull()
        & F.col("revision.text").isNotNull()
    )
    for prefix in excluded:
        cond = cond & ~F.col("title").startswith(prefix)
    return pages.where(cond)


def wiki_infoboxes(pages: DataFrame) -> DataFrame:
    """page_offset, page_id, title and the raw infobox of every article that has one."""
    boxes = article_pages(pages).select(
        "page_offset", F.col("id").alias("page_id"), "title", W.infobox(F.col("revision.text")).alias("infobox")
    )
    return boxes.where(F.col("infobox").isNotNull())


def infobox_fields(pages: DataFrame) -> DataFrame:
    """One row per key = value field of each article infobox, with the box type and field position."""
    return _fields(_infobox_parts(pages))


def _infobox_parts(pages: DataFrame) -> DataFrame:
    """The pieces of each article infobox between its bars: the type, then the fields."""
    return wiki_infoboxes(pages).select("page_offset", "page_id", W.infobox_parts(F.col("infobox")).alias("_parts"))


def _type_of_parts() -> Column:
    return W._ws_trim(F.regexp_replace(F.element_at("_parts", 1), r"^\s*Infobox", "")).alias("infobox_type")


def _fields(boxes: DataFrame) -> DataFrame:
    typed = boxes.select(
        "page_offset", "page_id", _type_of_parts(), F.posexplode(F.slice("_parts", 2, 2_147_483_647)).alias("_i", "_piece")
    )
    fields = typed.where(F.col("_piece").contains("="))
    return fields.select(
        "page_offset",
        "page_id",
        "infobox_type",
        (F.col("_i") + 1).cast("int").alias("field_pos"),
        W.field_key(F.col("_piece")).alias("key"),
        W.field_value(F.col("_piece")).alias("value"),
    )


def infobox_type_counts(pages: DataFrame) -> DataFrame:
    """Article pages per infobox type (a page repeated in the dump counts each time)."""
    boxes = wiki_infoboxes(pages)
    return boxes.groupBy(W.infobox_type(F.col("infobox")).alias("infobox_type")).agg(F.count(F.lit(1)).alias("pages"))


def infobox_field_coverage(pages: DataFrame) -> DataFrame:
    """Per infobox type and field key: article pages whose infobox has the key, and their share
    of the pages with that infobox type.

    A page element counts once per key however often the key repeats in its box.  Both counts are
    aggregates over the stored pieces of the boxes, joined on the type, so pages are parsed once.
    """
    stored = materialize(_infobox_parts(pages))
    fields = _fields(stored).select("page_offset", "infobox_type", "key").distinct()
    with_key = fields.groupBy("infobox_type", "key").agg(F.count(F.lit(1)).alias("pages"))
    per_type = stored.select(_type_of_parts()).groupBy("infobox_type").agg(F.count(F.lit(1)).alias("type_pages"))
    return with_key.join(per_type, "infobox_type").select(
        "infobox_type", "key", "pages", "type_pages", (F.col("pages") / F.col("type_pages")).alias("share")
    )


def redirect_targets(pages: DataFrame) -> DataFrame:
    """Every redirect title resolved through chains of redirects; cycles flagged.

    A title's redirect target comes from its newest revision when the dump holds several copies.
    """
    redirects = well_formed(pages).select(
        "title", F.col("revision.id").try_cast("long").alias("_rev"), "page_offset",
        W.redirect_target(F.col("revision.text")).alias("target"),
    ).where(F.col("title").isNotNull() & F.col("target").isNotNull())
    newest = redirects.groupBy("title").agg(
        F.max_by("target", F.struct(F.coalesce("_rev", F.lit(-1)), "page_offset")).alias("target")
    )
    resolved = G.follow_pointers(materialize(newest.select(F.col("title").alias("key"), "target")))
    return resolved.select(F.col("key").alias("title"), F.col("final").alias("final_target"), "hops", "cyclic")


def redirect_targets_current(pages: DataFrame) -> DataFrame:
    """Every title whose current copy is a redirect, resolved through the current copies of other titles.

    The current copy has the greatest whole-number revision id, then the greatest page_offset; copies
    without such an id come last.  Cycles have neither a final target nor hops.
    """
    revision = F.col("revision.id")
    number = F.when(revision.rlike(r"^\s*[0-9]{1,38}\s*\z"), F.regexp_replace(revision, r"\s", "").try_cast("decimal(38,0)"))
    current = well_formed(pages).where(F.col("title").isNotNull()).groupBy("title").agg(
        F.max(F.struct(number.alias("number"), "page_offset", W.redirect_target(F.col("revision.text")).alias("target"))).alias("copy")
    )
    resolved = G.follow_pointers(materialize(current.select(F.col("title").alias("key"), "copy.target").where("target is not null")))
    return resolved.select(
        F.col("key").alias("title"), F.col("final").alias("final_target"), F.when(~F.col("cyclic"), F.col("hops")).alias("hops"), "cyclic"
    )


def wanted_pages(pages: DataFrame) -> DataFrame:
    """Titles that no well-formed page has, with the number of articles (by title) that link to them.

    Articles are namespace-0 pages that aren't redirects; links to categories don't count.
    """
    text = F.col("revision.text")
    source = (F.col("ns") == "0") & W.redirect_target(text).isNull()
    links = F.regexp_extract_all(text, F.lit(r"\[\[([^\[\]]*)\]\]"), 1)
    stored = materialize(
        well_formed(pages).where(F.col("title").isNotNull()).select("title", F.when(source, links).alias("links"))
    )
    target = W._ws_trim(F.regexp_extract("link", r"^[^|#]*", 0))
    asked = stored.select("title", F.explode("links").alias("link")).select("title", target.alias("target")).distinct()
    counts = asked.where((F.col("target") != "") & ~F.col("target").startswith("Category:")).groupBy("target").agg(F.count("*").alias("pages"))
    return counts.join(stored.select(F.col("title").alias("target")), "target", "left_anti").select(F.col("target").alias("title"), "pages")


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct titles of well-formed, non-redirect namespace-0 pages) and distinct edges.

    An edge joins a node to every other node it links as [[X]] or [[X|label]] in any copy of it.
    The pages are parsed once: titles with their link lists are stored before nodes and edges
    are derived from them.
    """
    content = materialize(
        well_formed(pages)
        .where((F.col("ns") == "0") & F.col("title").isNotNull() & ~W.is_redirect(F.col("revision.text")))
        .select("title", W.link_targets(F.col("revision.text")).alias("links"))
    )
    nodes = content.select(F.col("title").alias("node")).distinct()
    raw = content.select(F.col("title").alias("src"), F.explode("links").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()
    edges = raw.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "dst")
    return nodes, edges


def link_pagerank(pages: DataFrame) -> DataFrame:
    """PageRank of article pages over their internal links (damping 0.85)."""
    nodes, edges = link_graph(pages)
    return G.pagerank(nodes, edges).select(F.col("node").alias("title"), "rank")


def link_pagerank_personalized(pages: DataFrame, topics: list[str]) -> DataFrame:
    """PageRank of article pages that always restarts from the pages titled ``topics``, which ranks pages near them."""
    nodes, edges = link_graph(pages)
    restart = nodes.where(F.col("node").isin(topics))
    return G.personalized_pagerank(nodes, edges, restart).select(F.col("node").alias("title"), "rank")


def link_components(pages: DataFrame) -> DataFrame:
    """Connected groups of pages (links in either direction): title, component, size."""
    nodes, edges = link_graph(pages)
    comp = G.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("title"), "component", "size")


def category_members(pages: DataFrame) -> DataFrame:
    """Distinct article page ids linking each category."""
    cats = article_pages(pages).select(
        F.col("id").alias("page_id"), F.explode(W.categories(F.col("revision.text"))).alias("category")
    ).distinct()
    return cats.groupBy("category").agg(F.count(F.lit(1)).alias("pages"))


def current_pages(pages: DataFrame) -> DataFrame:
    """The newest revision of each page id among well-formed pages with a numeric revision id."""
    cand = well_formed(pages).select(
        F.col("id").alias("page_id"),
        "title",
        F.col("revision.id").alias("_rid"),
        F.col("revision.timestamp").alias("timestamp"),
        F.col("revision.text").alias("text"),
    ).where(F.col("page_id").isNotNull() & F.col("_rid").rlike(r"^\s*[0-9]+\s*\z"))
    # An id too long for a whole number is none.
    return cand.withColumn("revision_id", F.regexp_replace("_rid", r"\s", "").try_cast("long")).drop("_rid").where("revision_id is not null")


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert page versions into a current-pages table, keeping the greatest revision per page id.

    Idempotent: merging the same versions again changes nothing.  Ties on the revision id keep the
    greater (title, timestamp, text), so the result does not depend on input order.
    """
    cols = ["page_id", "title", "revision_id", "timestamp", "text"]
    both = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    best = both.groupBy("page_id").agg(
        F.max(F.struct("revision_id", "title", "timestamp", "text")).alias("_best")
    )
    return best.select("page_id", "_best.title", "_best.revision_id", "_best.timestamp", "_best.text")


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(ids, text before, text) -> ids, counts and the difference of the texts by pieces between single spaces."""
    step = pa.struct([("op", pa.string()), ("piece", pa.string())])
    for batch in batches:
        for row in range(batch.num_rows):
            *ids, before, text = (column.slice(row, 1) for column in batch.columns)
            ops, pieces = piece_diff(before[0].as_py().split(" "), text[0].as_py().split(" "))
            diff = pa.StructArray.from_arrays([pa.array(ops, pa.string()), pa.array(pieces, pa.string())], fields=list(step))
            counts = [pa.array([ops.count(op)], pa.int64()) for op in (KEPT, REMOVED, ADDED)]
            yield pa.RecordBatch.from_arrays([*ids, *counts, pa.ListArray.from_arrays(pa.array([0, len(ops)], pa.int32()), diff)],
                                             ["page_id", "revision_id", "previous_id", "kept", "removed", "added", "diff"])


def revision_diffs(pages: DataFrame) -> DataFrame:
    """What each revision of a page changed against the one before it, one row per revision but a page's first.

    Revisions are ordered by id as whole numbers of any length; of copies of one revision, the last in the
    export counts.  Texts are cut at single spaces.  Output: page_id, revision_id, previous_id, the number of
    ``kept`` (as many as possible), ``removed`` and ``added`` pieces, and ``diff``, the pieces in order with '=',
    '-' or '+'.

    The order of revisions is worked out on ids alone; texts then join in pairs, so a page with very many
    revisions is compared by many tasks.
    """
    digits = F.regexp_replace("revision.id", "^0+(?=.)", "")
    stored = materialize(
        well_formed(pages).where(F.col("id").isNotNull() & F.col("revision.id").rlike(r"^[0-9]+\z")).select(
            F.col("id").alias("page_id"), F.struct(F.char_length(digits).alias("length"), digits.alias("digits")).alias("number"),
            F.col("revision.id").alias("revision_id"), "page_offset", F.coalesce("revision.text", F.lit("")).alias("text"),
        )
    )
    last = F.max(F.struct("page_offset", "revision_id")).alias("copy")
    copies = stored.groupBy("page_id", "number").agg(last).select("page_id", "number", "copy.*")
    before = lambda name: F.lag(name).over(Window.partitionBy("page_id").orderBy("number"))
    pairs = copies.withColumns({"previous_id": before("revision_id"), "previous_offset": before("page_offset")}).where("previous_offset is not null")
    texts = stored.select("page_offset", "text")
    joined = pairs.join(texts, "page_offset").join(texts.toDF("previous_offset", "previous_text"), "previous_offset")
    schema = "page_id string, revision_id string, previous_id string, kept long, removed long, added long, diff array<struct<op: string, piece: string>>"
    return joined.select("page_id", "revision_id", "previous_id", "previous_text", "text").mapInArrow(_compare_pieces, schema)


# ---------------------------------------------------------------------------------------------
# Jobs over the tables of a data folder


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return X.pages(read_table(spark, folder, "wiki_pages"))


def read_wiki_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page element: page_offset, title, id, revision, _corrupt_record."""
    return _pages(spark, folder).drop("ns")


def article_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    return article_pages(_pages(spark, folder)).select("page_offset", F.col("id").alias("page_id"), "title")


def extract_infobox_query(spark: SparkSession, folder: str) -> DataFrame:
    """The infobox (or null) of every well-formed page."""
    return well_formed(_pages(spark, folder)).select("page_offset", W.infobox(F.col("revision.text")).alias("infobox"))


def wiki_infoboxes_query(spark: SparkSession, folder: str) -> DataFrame:
    return wiki_infoboxes(_pages(spark, folder)).select("page_id", "title", "infobox")


def infobox_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    return infobox_fields(_pages(spark, folder))


def infobox_type_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return infobox_type_counts(_pages(spark, folder))


def infobox_field_coverage_query(spark: SparkSession, folder: str) -> DataFrame:
    return infobox_field_coverage(_pages(spark, folder))


def redirect_targets_query(spark: SparkSession, folder: str) -> DataFrame:
    return redirect_targets(_pages(spark, folder))


def redirect_targets_current_query(spark: SparkSession, folder: str) -> DataFrame:
    return redirect_targets_current(X.pages(read_table(spark, folder, "wiki_revisions")))


def revision_diffs_query(spark: SparkSession, folder: str) -> DataFrame:
    return revision_diffs(X.pages(read_table(spark, folder, "wiki_revisions")))


def wanted_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    return wanted_pages(_pages(spark, folder))


def link_pagerank_personalized_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks seen from two of the hub pages."""
    return link_pagerank_personalized(_pages(spark, folder), ["Central Lowlands", "Highland lakes"])


def link_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    return link_pagerank(_pages(spark, folder))


def link_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return link_components(_pages(spark, folder))


def category_members_query(spark: SparkSession, folder: str) -> DataFrame:
    return category_members(_pages(spark, folder))


def current_pages_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the dump into a current-pages table twice; the second merge must change nothing."""
    base = work_path(spark, "current-pages")
    versions = current_pages(_pages(spark, folder))
    merge_current(None, versions).write.mode("error").parquet(f"{base}/v1")
    merge_current(read_parquet(spark, f"{base}/v1"), versions).write.mode("error").parquet(f"{base}/v2")
    return read_parquet(spark, f"{base}/v2")
