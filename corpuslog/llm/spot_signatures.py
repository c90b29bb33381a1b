"""Document fingerprints from spot signatures.

A spot is a common word such as *the* or *und*; its signature is the chain of the next content words.
Running text is full of spots, while menus and lists have few, so the set of signatures follows
what a page says rather than what surrounds it (Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008).
Content words that no chain reaches, as in tables, code and other languages, are cut into pieces at
words chosen by their hash, with a signature for each piece, so that the set covers the whole text.
The fingerprint is that set; fingerprints are compared by Jaccard similarity, and sets whose sizes
alone rule out the asked-for similarity are not compared element by element.

Similar documents of a whole table are found through their rarest signatures: two sets that are similar
enough share one of them.  Sets are parted by length, so only those of about the same length meet.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslog.llm.joins import id_list
from corpuslog.llm.near_duplicates import linked_components
from corpuslog.llm.shingles import hash_words, mix
from corpuslog.session import materialize

#: Common words of English, German, French and Spanish.
SPOTS = (
    "a an and are as at by for from in is it of on that the this to was with "
    "das der die ein eine für im ist mit nicht und von zu "
    "dans de des du en est et la le les pour que un une "
    "con del el las los no por se su una y"
)
CHAIN = 2
#: Average number of words in a piece of a stretch without spots.
PIECE = 4

_SPOT_HASHES = np.unique(hash_words(SPOTS.encode().split()))
#: ASCII marks separate words.
_SPACED = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256))


def signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text.

    The beginning of a text is a spot too, so that any text with a content word has a signature.  A
    text without one has the signature of its characters, and the empty text none.
    """
    raw = text.encode("utf-8", "surrogatepass")
    hashes = hash_words(raw.lower().translate(_SPACED).split())
    is_spot = np.isin(hashes, _SPOT_HASHES)
    content = hashes[~is_spot]
    if not len(content):
        return hash_words([raw]).astype(np.uint32) if raw else np.empty(0, np.uint32)
    following = np.concatenate([[0], np.cumsum(~is_spot)[is_spot]])  # the next content word of each spot
    spots = np.concatenate([[np.uint64(1)], hashes[is_spot]])[following < len(content)]
    following = following[following < len(content)]
    rest = np.ones(len(content) + CHAIN, bool)
    for link in range(CHAIN):
        rest[following + link] = False
    pieces = _pieces(content, np.flatnonzero(rest[: len(content)]))
    padded = np.concatenate([content, np.zeros(CHAIN - 1, np.uint64)])
    for link in range(CHAIN):
        spots = mix(spots + padded[following + link])
    return np.unique(np.concatenate([spots, pieces]).astype(np.uint32))


def _pieces(content: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """A hash for each piece of the words at the places ``rest``; a piece ends where the places have a gap or a chosen word follows."""
    if not len(rest):
        return np.empty(0, np.uint64)
    words = content[rest]
    first = np.flatnonzero((np.diff(rest, prepend=-2) != 1) | (words % np.uint64(PIECE) == 0))
    place = np.arange(len(rest)) - np.repeat(first, np.diff(first, append=len(rest)))
    return mix(np.add.reduceat(mix(words + place.astype(np.uint64)), first))


def fingerprint(found: np.ndarray) -> str:
    """Signatures as text: base64 of little-endian 32-bit numbers in ascending order."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without a comparison if their sizes keep it below ``at_least``."""
    small, large = sorted((a, b), key=len)
    if not len(large):
        return 1.0
    if len(small) < at_least * len(large) or not len(small):
        return 0.0
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[places] == small).sum())
    return shared / (len(small) + len(large) - shared)


def compare_texts(rows: DataFrame, text_column: str, other_columns: list[str]) -> DataFrame:
    """Fingerprint a text column and others, and tell how alike the texts of each row are.

    Adds ``fingerprint`` for ``text_column``, and for each other column ``<name>_fingerprint`` and
    ``near_<name>``, its likeness to the text from 0 to 1.  The text columns are left out of the result.
    A null text counts as empty; two empty texts are alike.  Columns that already have one of the added
    names are replaced.
    """
    texts = [text_column, *other_columns]
    added = [("fingerprint", "string")]
    for name in other_columns:
        added += [(f"{name}_fingerprint", "string"), (f"near_{name}", "double")]
    kept = [field for field in rows.schema.fields if field.name not in {*texts, *(name for name, _ in added)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [[signatures(text.as_py() or "") for text in part.column(k)] for k in range(len(texts))]
                columns = [pa.array([fingerprint(own) for own in sets[0]], pa.string())]
                for other in sets[1:]:
                    columns.append(pa.array([fingerprint(found) for found in other], pa.string()))
                    columns.append(pa.array([likeness(own, found) for own, found in zip(sets[0], other)], pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[len(texts) :], *columns], [f.name for f in kept] + [name for name, _ in added])

    schema = StructType([*kept])
    for name, kind in added:
        schema.add(name, kind)
    return rows.select(*texts, *(field.name for field in kept)).mapInArrow(run, schema)


def _signature_sets(texts: DataFrame) -> DataFrame:
    """(id, text) -> id, ``n`` and the sorted ``signatures`` of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [signatures(text.as_py() or "").astype(np.int64) for text in part.column(1)]
                columns = [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "signatures"])

    return texts.mapInArrow(run, "id long, n long, signatures array<long>")


def similar_documents(documents: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose signature sets are at least ``percent`` % similar (Jaccard).

    Output, a row per document: the id, ``n_signatures`` and ``component_id``, the smallest id it is linked with,
    directly or through others, itself included.  Null and empty texts are linked with nothing, and rows
    with a null id have a null component.  Texts under the same id belong to one group.  Other columns are not read.

    A set of n signatures shares one of its n - ceil(n * percent / 100) + 1 rarest with every similar set, so only
    documents that share one of those meet, and of these only sets of the same or the next class of length.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = _signature_sets(texts).withColumn("digest", F.sha2(F.array_join("signatures", " ").cast("binary"), 256))
    prints = materialize(found)
    copies = prints.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = materialize(
        prints.join(copies, "digest").where("id = first").dropDuplicates(["digest"])
        .select("id", "n", "signatures", F.monotonically_increasing_id().alias("row"))
    )
    spread = firsts.select("row", "id", "n", F.explode("signatures").alias("signature"))
    counts = spread.groupBy("signature").agg(F.count("*").alias("times"))
    by_rarity = F.array_sort(F.collect_list(F.struct("times", "signature")))
    rare = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    rarest = spread.join(counts, "signature").groupBy("row", "id", "n").agg(by_rarity.alias("all"))
    # Classes are a little wider than the greatest ratio of similar lengths, so rounding parts no similar sets.
    width = max(1.001 * math.log(100 / percent), 0.001)
    length = F.floor(F.log(F.col("n").cast("double")) / width)
    met = rarest.select("id", "n", F.explode(F.slice("all", F.lit(1), rare)).alias("rare")).where("rare.times > 1")
    met = met.select("id", "n", F.explode(F.array(length, length + 1)).alias("length"), "rare.signature")
    met = met.select("id", "n", F.xxhash64("length", "signature").alias("key"), F.lit(0).alias("band")).distinct()
    members = materialize(met.join(met.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "key"))
    candidates = id_list(members.select("id").distinct())
    sets = materialize(
        firsts.join(candidates, "id", "left_semi").select("id", F.array().cast("array<long>").alias("bands"), F.col("signatures").alias("shingles"))
    )
    components = linked_components(members, candidates, sets, percent)
    return (
        prints.select("id", "n", "digest").join(copies, "digest", "left")
        .join(components.select(F.col("id").alias("first"), "component"), "first", "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_signatures"),
                F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )
