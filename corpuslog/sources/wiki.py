"""Reading a MediaWiki XML export page by page.

Each ``<page>`` element is parsed on its own with Spark's ``from_xml`` in PERMISSIVE mode, so a
malformed page becomes a corrupt record (all fields null, ``_corrupt_record`` holding its text)
and never hides the pages after it.  Entities are decoded by the XML parser.  The schema is given,
not inferred: ``revision.text`` has attributes (``bytes``, ``xml:space``) and would otherwise be
inferred as a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators.relational import spread

PAGE_SCHEMA = (
    "title string, ns string, id string, "
    "revision struct<id: string, timestamp: string, text: string>, "
    "_corrupt_record string"
)

_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_page(page_xml: Column) -> Column:
    """Struct of one page element: title, ns, id (direct child), revision, _corrupt_record.

    Surrounding white space is removed first; an element that is not well-formed XML yields
    null fields and its text in ``_corrupt_record``.
    """
    trimmed = F.regexp_replace(page_xml, r"^\s+|\s+$", "")
    return F.from_xml(trimmed, PAGE_SCHEMA, _XML_OPTIONS)


def pages(elements: DataFrame, xml_col: str = "page_xml", keep: tuple[str, ...] = ("page_offset",)) -> DataFrame:
    """One row per page element: ``keep`` columns, title, ns, id, revision, _corrupt_record.

    A malformed element has null fields, and its text as stored in ``_corrupt_record``.  Each element is
    parsed once: later filters stop at the generator instead of repeating the parse.
    """
    parsed = spread(elements).select(*keep, F.col(xml_col).alias("_xml"), F.inline(F.array(parse_page(F.col(xml_col)))))
    whole = F.col("_corrupt_record").isNull()
    return parsed.select(
        *keep, *(F.when(whole, F.col(name)).alias(name) for name in ("title", "ns", "id", "revision")),
        F.when(~whole, F.col("_xml")).alias("_corrupt_record"),
    )


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page elements of XML export files, one row per ``<page>`` (page_offset, page_xml), for ``pages``.

    ``page_offset`` is unique and increases along a file; it is not a byte offset.

    Records are cut at ``</page>``; the text before the first ``<page>`` (site info, the root element) is
    dropped and the end tag restored.  This assumes ``</page>`` never occurs inside CDATA or a
    comment, which holds for MediaWiki exports.
    """
    raw = spark.read.option("lineSep", "</page>").text(path)
    cut = F.substring("value", F.instr("value", "<page>"), F.length("value"))
    return raw.withColumn("page_offset", F.monotonically_increasing_id()).where(F.col("value").contains("<page>")).select(
        "page_offset", F.concat(cut, F.lit("</page>")).alias("page_xml")
    )
