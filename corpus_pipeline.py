"""From raw documents to packed training sequences, in stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.llm import language, near_duplicates, packing, secrets
from corpuslog.llm.joins import id_list
from corpuslog.session import table_path, work_path


def keep_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: list[str] | None = None, least_score: float = 0.0
) -> DataFrame:
    """Keep documents in one of ``languages`` (all that the labels name, if None) and write the language found into ``lang``.

    Null texts and texts without a letter have no language and go, as do those whose language is less
    certain than ``least_score``.  Without any labelled text to learn languages from, all other documents
    stay as they are.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    found = language.identify(docs.select(others, "text"), model, id_column="others", with_text=True)
    wanted = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least_score)
    if languages is not None:
        wanted = wanted & F.col("lang_pred").isin(languages)
    columns = {"text": F.col("text"), "lang": F.col("lang_pred").alias("lang")}
    return found.where(wanted).select(*[columns.get(name, F.col(f"others.`{name}`")) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Rows without an id, and rows that share one, are told apart by their texts: of equal rows one stays, and
    different texts under one id count as different documents.
    """
    counted = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    rows, key = docs.select(F.struct("*").alias("row")), F.col("row.doc_id")
    if shared := not counted.isEmpty():
        repeated = id_list(counted.where("doc_id is not null").select(F.col("doc_id").alias("again")))
        rows = rows.join(repeated, F.col("row.doc_id") == F.col("again"), "left")
        by_text = F.xxhash64("row.doc_id", "row.text")
        key = F.when(F.col("again").isNotNull() | F.col("row.doc_id").isNull(), by_text).otherwise(F.col("row.doc_id"))
    rows = rows.select("row", key.alias("key"), F.col("row.text").alias("text"))
    groups = near_duplicates.near_duplicates(rows, id_column="key")
    copies = id_list(groups.where("not kept").select("key").distinct())
    kept = rows.join(copies, "key", "left_anti")
    if shared:
        single = F.col("key").eqNullSafe(F.col("row.doc_id"))
        kept = kept.where(single).unionByName(kept.where(~single).dropDuplicates(["key"]))
    return kept.select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay, and ``n_chars`` follows the new text."""
    model = secrets.train(secrets.made_up_findings(spark))
    cleaned = secrets.redact(docs, secrets.scan(docs, model, path_column="source"))
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens.

    The executors still hold memory of the stages before, so the tokenizer keeps little.
    """
    return packing.pack_pieces(packing.token_pieces(docs, remembered_words=150_000, texts_at_once=250))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read back by the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
