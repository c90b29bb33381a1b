"""Secret scan: find strings that look like credentials and drop the false positives.

Candidates are long runs of key characters with a digit, and all values of 8 or more characters that
are assigned to a name such as *password* or *token*.  Most of them are harmless: checksums, ids, card or
part numbers, names with a year, code.  A random forest tells them apart by length, changes between
kinds of characters, the share covered by dictionary words, the path of the document and the
neighbouring words.  It is trained on labelled findings; without any, on made-up ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.session import table_path

#: Characters before and after a candidate that count as its neighbourhood.
NEIGHBOURHOOD = 48
#: Labelled findings used for training, at most.
TRAINING_FINDINGS = 20_000
MADE_UP_FINDINGS = 6_000
REPLACEMENT = "<secret>"

#: Words around credentials, around other long codes, and in names that programs give to things.
SECRET_WORDS = "api apikey auth authorization aws bearer client credential key passphrase passwd password private pwd secret token"
HARMLESS_WORDS = (
    "build card checksum commit digest etag example fingerprint guid hash id integrity isbn md5 order phone placeholder "
    "revision sample serial sha sha1 sha256 sha512 tracking uuid version"
)
DICTIONARY = (
    "account album archive article backup banner button cache camera category channel chapter client color column comment config "
    "content controller country customer data default device document download email error event example export file final folder "
    "footer form gallery group handler header height history home image import index info input invoice item language layout level "
    "library list local location login manager market media member menu message model module month name network news number object "
    "option order output package page panel parent photo picture player post preview price print process product profile project "
    "public query record release report request response result review sample screen script search section server service session "
    "setting source status store style summary support system table target template test text thumbnail time title tool update "
    "upload user value vendor version video view week widget width window year"
)
#: Parts of paths whose files hold examples and generated text rather than credentials in use.
HARMLESS_PATHS = "dist doc docs example examples fixture fixtures lock min mock node_modules sample spec test tests vendor"

#: A run of at least 16 key characters, of which one is a digit; equals signs belong to it only as padding at its end.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: The place after a secret word, the rest of its name, a sign, and the opening quote if there is one.
_ASSIGNED = (
    r"""(?<=[=:> \t"'`])(?<=[=:>][ \t]{0,4}\\?["'`]?(?:(?i:bearer|basic) )?)"""
    rf"""(?<=(?:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))(?i:{"|".join(SECRET_WORDS.split())})(?![a-z])[\w-]{{0,24}}"""
    r"""\\?["'`]?\]?[ \t]{0,4}(?:=>|:=|==?|:)[ \t]{0,4}\\?["'`]?(?:(?i:bearer|basic) )?)(?!(?i:bearer|basic) )"""
)
_QUOTED = "|".join(rf"(?<={quote})[^{quote}\r\n]{{7,}}[^{quote}\r\n\\](?=\\?{quote})" for quote in "\"'`")
#: A value of at least 8 characters that is assigned to a secret word: up to the closing quote, else up to a space or separator.
ASSIGNED_VALUE = rf"""{_ASSIGNED}(?:{_QUOTED}|(?![=:>])[^\s"'`<>&;,]{{7,}}[^\s"'`<>&;,.:)\]}}\\])"""
CANDIDATE = f"(?:{ASSIGNED_VALUE}|{LONG_RUN})"

FEATURES = [
    "length", "changes", "digits", "capitals", "covered", "harmless_path", "secret_words", "harmless_words", "assigned", "enclosed", "code",
]


def _any_word(words: str) -> str:
    return rf"(?<![a-z0-9])(?:{'|'.join(words.split())})(?![a-z0-9])"


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` to findings with ``value``, ``before``, ``after`` and ``path``; nulls count as empty."""
    value, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("value", "before", "after", "path"))
    size = F.greatest(F.length(value), F.lit(1))
    around = F.lower(F.concat_ws(" ", before, after))  # what names a secret stands before it
    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY.split(), key=len, reverse=True)), ""))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    count = lambda text, words: F.regexp_count(text, F.lit(_any_word(words))).cast("double")
    # The words of aName are apart as those of a_name are.
    names = F.lower(F.regexp_replace(before, "(?<=[a-z0-9])(?=[A-Z])", "_"))
    return findings.withColumns(
        {
            "length": F.least(F.length(value), F.lit(200)).cast("double"),
            "changes": share(change),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "covered": 1 - uncovered / size,
            "harmless_path": F.lower(path).rlike(_any_word(HARMLESS_PATHS)).cast("double"),
            "secret_words": count(names, SECRET_WORDS.replace("api ", "api[_-]?key api ", 1)),
            "harmless_words": count(around, HARMLESS_WORDS),
            "assigned": before.rlike(r"""[A-Za-z_]["']?\s*(?:=|:|=>)\s*["'`]?\s*$""").cast("double"),
            "enclosed": before.rlike(r"""(?:["'`]|[^\s=]=)$""").cast("double"),  # a literal, not a word of prose or a variable
            "code": value.rlike(r"^[$%{(\[]|^\w+(?:\.\w+)*[(\[]|^[A-Za-z_]+(?:\.[A-Za-z_]+)+$|://").cast("double"),
        }
    )


def made_up_findings(spark: SparkSession, rows: int = MADE_UP_FINDINGS) -> DataFrame:
    """Invented findings with labels, for use where nobody has labelled real ones; no value is a real credential."""
    pick = lambda options, salt: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    digest = F.sha2(F.col("id").cast("string"), 512)
    size = lambda least, most: F.pmod(F.hash("id", F.lit("size")), F.lit(most - least + 1)) + least
    hexadecimal = F.substring(digest, F.lit(1), F.element_at(F.array(*map(F.lit, (32, 40, 40, 64))), F.pmod(F.hash("id"), F.lit(4)) + 1))
    hexadecimal = F.when(F.pmod(F.hash("id", F.lit("case")), F.lit(6)) == 0, F.upper(hexadecimal)).otherwise(hexadecimal)
    mixed = F.substring(F.translate(F.base64(F.unhex(digest)), "+/=", "A7b"), F.lit(1), size(20, 64))
    capitals = F.upper(F.substring(F.translate(F.base64(F.unhex(digest)), "+/=", "Q4Z"), 1, 20))
    digits = F.substring(F.translate(digest, "abcdef", "401729"), F.lit(1), size(16, 20))
    names = DICTIONARY.split()
    name = F.concat_ws("_", pick(names, "a"), pick(names, "b"), pick(names, "c"), F.pmod(F.hash("id"), F.lit(3000)).cast("string"))
    secret_name = F.concat(pick(["", "my ", "the new ", "export ", "de la ", "und "], "lead"), pick(
        ["token", "api_key", "apikey", "secret", "client_secret", "password", "passwd", "auth token", "private key", "access key", "TOKEN", "API_KEY"], "name"))
    assigned = F.concat(secret_name, pick([' = "', "=", ": ", " = ", "='", '": "', " => "], "sign"))
    harmless = F.concat(pick(["commit ", "sha256:", "checksum ", "md5 = ", "etag: ", "revision ", "build id ", "integrity: ", "digest=", "uuid: ", "hash "], "what"))
    syllables = "an bel dra fi gon hun ka lo mar ni os ter um vi wex zu".split()
    word = F.concat(*(pick(syllables, f"syllable {k}") for k in range(4)))
    word = F.when(F.pmod(F.hash("id", F.lit("first")), F.lit(3)) == 0, F.initcap(word)).otherwise(word)
    password = F.concat(word, pick(["-", "", "!", "_", "@", "#", "."], "mark"), F.pmod(F.hash("id"), F.lit(3000)).cast("string"), pick(["", "", "!", "$"], "last"))
    mingled = F.substring(mixed, F.lit(1), F.pmod(F.hash("id", F.lit("short")), F.lit(10)) + 8)
    literal = F.concat(secret_name, pick([' = "', "='", '": "', " = '", "="], "quote"))
    loose = F.concat(secret_name, pick([": ", " = "], "loose"))
    code = F.concat(pick(["${", "get_", "self.", "os.environ[", "request.", "$(", "https://"], "code"), pick(names, "a"), pick([".", "_"], "dot"), pick(names, "b"))
    code = F.when(code.startswith("get_"), F.concat(code, F.lit("()"))).otherwise(code)
    prose = pick(["it was on the ", "and then ", "", "siehe auch ", "para los ", "of this "], "prose")
    kinds = [  # value, text before, path, secret or not
        (hexadecimal, assigned, "src", 1), (mixed, assigned, "config", 1), (capitals, assigned, "", 1),
        (mixed, F.lit("Authorization: Bearer "), "", 1), (hexadecimal, F.concat(secret_name, F.lit(" ")), "", 1),
        (hexadecimal, harmless, "src", 0), (mixed, harmless, "package.lock", 0), (digits, prose, "", 0),
        (digits, pick(["card ", "order ", "phone ", "isbn ", "tracking id: "], "number"), "", 0), (name, assigned, "src", 0),
        (digits, F.concat(secret_name, pick([" of ", ". ", " "], "then")), "", 0), (name, prose, "", 0), (hexadecimal, prose, "docs", 0), (mixed, assigned, "tests/fixtures", 0),
        (password, assigned, "src", 1), (password, assigned, "", 1), (mingled, assigned, "", 1), (word, literal, "config", 1),
        (word, loose, "", 0), (code, assigned, "src", 0), (F.concat_ws("_", pick(names, "a"), pick(names, "b")), assigned, "", 0),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds)))
    choose = lambda place: reduce(lambda found, k: F.when(kind == k, kinds[k][place]).otherwise(found), range(len(kinds)), F.lit(None))
    return spark.range(rows).select(
        choose(0).alias("value"), choose(1).alias("before"), pick(['"', "", " of the", ";", "\n"], "end").alias("after"),
        choose(2).alias("path"), choose(3).cast("int").alias("label"),
    )


def train(findings: DataFrame) -> PipelineModel:
    """Fit the forest on findings with ``value``, ``before``, ``after``, ``path`` and ``label`` (1 for a secret, else 0).

    At most about ``TRAINING_FINDINGS`` rows are used, chosen by a hash; rows with a null label are left out.
    """
    labelled = findings.where("label is not null")
    share = min(1.0, TRAINING_FINDINGS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("value", "before", "after"), F.lit(1 << 30)) < share * (1 << 30))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(sample))


def candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """Every candidate of every text with its ``start`` (characters before it) and its neighbourhood."""
    path: Column = F.col(path_column).cast("string") if path_column else F.lit("")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), path.alias("path"))
    texts = texts.where(F.col("text").rlike(CANDIDATE)).withColumn("row", F.monotonically_increasing_id())
    between, values = F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    earlier = F.concat(F.array(F.lit("")), values)  # a name can be a candidate itself, and its value the next one
    parts = F.arrays_zip(between.alias("between"), values.alias("value"), F.slice(between, 2, 1 << 30).alias("next"), earlier.alias("earlier"))
    short = lambda text, start: F.substring(text, start, NEIGHBOURHOOD)
    found = texts.select("id", "path", "row", F.posexplode(parts).alias("number", "part")).where("part.value is not null").select(
        "id", "path", "row", "number", "part.value", F.length("part.between").alias("gap"),
        short(F.concat(short(F.col("part.earlier"), -NEIGHBOURHOOD), short(F.col("part.between"), -NEIGHBOURHOOD)), -NEIGHBOURHOOD).alias("before"), short(F.col("part.next"), 1).alias("after"),
    )
    to_here = Window.partitionBy("row").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(to_here)
    return found.withColumn("start", end - F.length("value")).select("id", "start", "value", "before", "after", "path")


def scan(
    documents: DataFrame, model: PipelineModel, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None
) -> DataFrame:
    """Judge every candidate of every whole text.

    Output, a row per candidate: the id, ``start``, ``value``, ``probability`` of a secret, and ``secret``, whether
    that is above one half.  Null and empty texts have no candidates; repeated rows are scanned each.
    """
    judged = model.transform(with_features(candidates(documents, id_column, text_column, path_column)))
    probability = vector_to_array("probability")[1]
    return judged.select(
        F.col("id").alias(id_column), "start", "value", probability.alias("probability"), (probability > 0.5).alias("secret")
    )


def redact(documents: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace the secrets among ``findings`` in their documents; all rows and columns stay."""
    secrets = findings.where("secret").groupBy(F.col(id_column).alias("_found_in")).agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    cleaned = F.aggregate(longest_first, F.col(text_column), lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT)))
    joined = documents.join(secrets, F.col(id_column).eqNullSafe(F.col("_found_in")), "left")
    return joined.withColumn(text_column, F.when(F.col("_secrets").isNull(), F.col(text_column)).otherwise(cleaned)).select(*documents.columns)


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """All candidates in the documents with the forest's verdict."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return scan(documents, train(made_up_findings(spark)), path_column="source")
