"""Allow and block lists for URLs, matched by the longest rule.

A rule is a host followed by the beginning of a path: ``example.org/es/`` covers that folder on
example.org and on all its subdomains.  Rules live in a trie over the host labels from the right and
then the path segments, so a URL is matched in one walk however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslog.session import table_path

ALLOW, BLOCK = "allow", "block"
#: Rules up to this many characters in all, about 60 MB as a trie, are sent to every task; longer lists are joined.
TRIE_CHARACTERS = 1_000_000

PAGE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def host_of(url):
    """Host of a URL column, A-Z lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def path_of(url):
    """Path of a URL column: what follows the host, to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Longest-match lookup of a host and path among rules written ``host/path-beginning``.

    Host labels are followed from the right; each host node may hold a tree of whole path segments,
    whose nodes list the unfinished last segments of rules (``endings``).  The longest rule that
    fits wins; of two equally long ones, that with the longer host; a rule listed twice blocks if
    either entry does.  A rule without a slash covers all paths, the empty one too.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {"labels": {}}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node["labels"].setdefault(label, {"labels": {}})
            *whole, last = (slash + path).split("/")
            node = node.setdefault("paths", {"segments": {}, "endings": {}})
            for segment in whole:
                node = node["segments"].setdefault(segment, {"segments": {}, "endings": {}})
            if node["endings"].get(last, (rule, ALLOW))[1] == ALLOW:
                node["endings"][last] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule and its verdict; (None, None) if no rule fits."""
        best, segments, node = (None, None), path.split("/"), self.root
        for label in reversed(host.split(".")):
            node = node["labels"].get(label)
            if node is None:
                break
            below = node.get("paths")
            for segment in segments:
                if below is None:
                    break
                endings = below["endings"]
                fitting = (endings[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in endings) if endings else ()
                for found in fitting:
                    if best[0] is None or len(found[0]) >= len(best[0]):
                        best = found
                below = below["segments"].get(segment)
        return best


def _match_by_join(places: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The same result as the trie for rule lists too long to send around: (host, path) -> rule, verdict."""
    table = places.sparkSession.createDataFrame(rules, "verdict string, rule string")
    slash = F.instr("rule", "/")
    table = table.groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        "rule", "verdict",
        F.when(slash > 0, F.substring("rule", F.lit(1), slash - 1)).otherwise(F.col("rule")).alias("_host"),
        F.when(slash > 0, F.substring("rule", slash, F.length("rule"))).otherwise("").alias("_path"),
    )
    lengths = table.select(F.length("_path").alias("n")).distinct()
    lengths = F.lit([r.n for r in lengths.collect()])
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    keys = places.select("host", "path").distinct()
    keys = keys.select("host", "path", F.explode(hosts).alias("_host"), paths.alias("_paths"))
    keys = keys.select("host", "path", "_host", F.explode("_paths").alias("_path"))
    best = keys.join(table, ["_host", "_path"]).groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), F.length("_host"), "rule", "verdict")).alias("best")
    )
    return places.join(best, ["host", "path"], "left").select(*places.columns, "best.rule", "best.verdict")


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    trie_characters: int = TRIE_CHARACTERS,
) -> DataFrame:
    """Judge every URL of ``pages`` by ``rules``, pairs of a verdict (allow or block) and a rule.

    Output, a row per page: the id, ``host``, ``path``, the winning ``rule`` (null if none fits) and
    the ``verdict``, which is ``default`` without a rule.  A null URL, and one without ``://``, has an
    empty host and path, which no rule with a host fits.  Repeated rows stay; other columns are not
    read.  The trie goes to every task while the rules hold at most ``trie_characters`` characters;
    longer lists are joined on host and path beginnings, with the same result.
    """
    rules = list(rules)
    url = F.col(url_column)
    places = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
    if sum(len(rule) for _, rule in rules) > trie_characters:
        judged = _match_by_join(places, rules)
    else:
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup = trie.value.match
            for batch in batches:
                hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
                found = [lookup(host, path) for host, path in zip(hosts, paths)]
                columns = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "rule", "verdict"])

        judged = places.mapInArrow(match, StructType([*places.schema.fields]).add("rule", "string").add("verdict", "string"))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_urls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every page URL judged by the crawl rules ``PAGE_RULES``."""
    return filter_urls(spark.read.parquet(table_path(folder, "pages")), PAGE_RULES)
