"""Language identification and secret scan by held-out accuracy, and the pipeline on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpuslog.llm import language, secrets

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, row int"
#: Made up for the test; not a real credential.
KEY = "3f9a6c1e8b7d4025a1c9e3f7b6d80412ce5a97f1"


def test_language_of_held_out_documents(spark):
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit(documents.where(~is_held_out))
    held_out = documents.where(is_held_out)
    right = language.identify(held_out, model).join(held_out, "doc_id").where("lang = lang_pred and score between 0 and 1")
    assert right.count() >= 0.98 * held_out.count()


def test_languages_with_little_text_take_no_other_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # Made up for the test: one language with three words, two without any.
    little = spark.createDataFrame([(-1, "gorp blan tizz", "xa"), (-2, "42", "xb"), (-3, "", "xc")], "doc_id long, text string, lang string")
    model = language.fit(documents.where("doc_id % 4 <> 2").unionByName(little))
    assert not {"xb", "xc"} & set(model.languages) and "xa" in model.languages
    held_out = documents.where("doc_id % 4 = 2")
    right = language.identify(held_out, model).join(held_out, "doc_id").where("lang = lang_pred")
    assert right.count() >= 0.98 * held_out.count()


def test_language_with_many_copies_of_one_text(spark):
    copies = spark.range(500).selectExpr("'le chat et le chien' AS text", "'fr' AS lang")
    others = spark.range(500).selectExpr("concat('the dog and the cat ', id) AS text", "'en' AS lang")
    assert language.fit(copies.unionByName(others), documents=20).languages == ["en", "fr"]


def test_language_of_odd_texts(spark):
    labelled = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)]
    model = language.fit(spark.createDataFrame(labelled, "text string, lang string"))
    texts = [None, "", "12 !?", "the", "chiens", "漢字"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(table, model).collect()}
    assert [found[k] for k in range(3)] == [("und", 0.0)] * 3
    assert [found[k][0] for k in range(3, 6)] == ["en", "fr", "en"] and found[5][1] == 0.5
    nothing = language.fit(table.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language.identify(table, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.train(secrets.made_up_findings(spark).where("pmod(hash(value), 4) <> 0"))


def test_secrets_of_held_out_findings(spark, forest):
    held_out = secrets.made_up_findings(spark).where("pmod(hash(value), 4) = 0")
    judged = forest.transform(secrets.with_features(held_out))
    assert judged.where("prediction = label").count() >= 0.97 * judged.count()


def test_secrets_are_found_in_place_and_redacted(spark, forest):
    text = f'é see commit {KEY[::-1]} and set token = "{KEY}" for user_profile_image_2048'
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (None, text, "x"), (5, "a1" * 200_000, "x"), (1, text, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, value string")
    found = secrets.scan(table, forest).collect()
    assert all(text[r.start : r.start + len(r.value)] == r.value for r in found if r.doc_id != 5)
    assert sorted((r.doc_id or 0, r.value) for r in found if r.secret and r.doc_id != 5) == [(0, KEY), (1, KEY), (1, KEY)]
    cleaned = secrets.redact(table, secrets.scan(table, forest)).where("doc_id = 1 or doc_id is null").collect()
    assert [r.text for r in cleaned] == [text.replace(KEY, secrets.REPLACEMENT)] * 3


def test_secrets_without_quotes_and_short_passwords(spark, forest):
    # All credentials are made up for the test.
    texts = {
        f"export API_KEY={KEY}": KEY, f"see https://example.com/list?token={KEY}&page=2": KEY, f"AWS_SECRET_ACCESS_KEY_2={KEY}": KEY,
        'password = "hunter-2024"': "hunter-2024", "DB_PASSWORD=Wexlor#81!": "Wexlor#81!", '{"clientSecret": "zufi-9931"}': "zufi-9931",
        "password = 'maroskavi'": "maroskavi", f"Authorization: Bearer {KEY}": KEY, f"secret: {KEY}==": f"{KEY}==",
        "password: forgotten yesterday": None, "token = request.headers": None, 'the key: understanding "people"': None, f"commit={KEY}": None,
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.value for r in secrets.scan(table, forest).where("secret").collect()}
    assert {text: found.get(k) for k, text in enumerate(texts)} == texts


def test_pipeline_stages_on_odd_rows(spark):
    prose = "the cat sat on the mat and looked at the dog that ran to the house"
    rows = [(1, prose, "en", "s", 1, "x", 1), (2, prose + " today", "en", "s", 1, "x", 1), (3, None, None, None, None, None, None), (4, "42", "en", "s", 1, "", 1),
            (5, f'password = "{KEY}" is what the note of the day said', "en", "s", 1, "", 1), (5, f'password = "{KEY}" is what the note of the day said', "en", "s", 1, "", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        assert stage(spark, docs.limit(0), "").count() == 0
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == 2 and kept[1] == prose and KEY not in kept[5]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {1, 5} and len({r.sequence_id for r in packed}) == 1


def test_language_stage_without_labels(spark):
    rows = [(1, "the cat", None, None, None, None, None), (2, None, None, None, None, None, None), (3, "42", None, None, None, None, None), (4, "漢字", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for labelled in (docs, docs.withColumn("lang", F.when(F.col("doc_id") == 3, "en"))):
        assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, labelled, "").collect()) == [1, 4]


def test_language_stage_writes_and_selects_languages(spark):
    english, german = "the cat sat on the mat and looked at the dog", "die Katze saß auf der Matte und sah den Hund an"
    rows = [(n, text, lang, None, None, None, None) for n, (text, lang) in enumerate([(english, "en"), (german, "de"), (english + " again", None), (german + " heute", None), ("42", "en")])]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    stage = lambda **options: sorted((r.doc_id, r.lang) for r in corpus_pipeline.keep_languages(spark, docs, "", **options).collect())
    assert stage() == [(0, "en"), (1, "de"), (2, "en"), (3, "de")]
    assert stage(languages=["de"]) == [(1, "de"), (3, "de")] and stage(least_score=1.1) == []


def test_near_duplicate_stage_keeps_different_texts_under_one_id(spark):
    text = lambda n: " ".join(f"word{n}x{i}" for i in range(40))
    rows = [(1, text(1)), (1, text(2)), (1, text(2)), (2, text(1) + " more"), (3, text(3)), (None, text(4)), (None, text(4)), (None, text(5))]
    docs = spark.createDataFrame([(*row, None, None, None, None, None) for row in rows], DOCUMENTS)
    kept = [r.text.removesuffix(" more") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == [text(n) for n in range(1, 6)]
