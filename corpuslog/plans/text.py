"""Text jobs over play scripts: word counts, repeated lines and ranked term frequencies.

Input tables (in a data folder): ``play_lines`` (line_id, work_id, work, line_no, value) and
``stop_words`` (word, list_pos).  Two tokenisations exist, kept apart on purpose:

* word count rules - lower-case the line, remove space-padded stop words in list order, turn
  '.,:;' into spaces, split on single spaces and drop trailing empty pieces;
* term frequency rules - split on single spaces keeping every piece, upper-case, delete '.,:;',
  drop blank tokens and tokens equal to an upper-cased stop word.

Each ``*_query(spark, folder)`` function runs one job over the tables of ``folder``.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions import text as T
from corpuslog.operators import relational as R
from corpuslog.operators import sequences as Q
from corpuslog.operators import sketches as K
from corpuslog.operators.similarity import nearest_by_cosine
from corpuslog.operators.topics import learn_topics
from corpuslog.session import materialize, work_path
from corpuslog.sources import files as io
from corpuslog.sources.files import read_table

# ---------------------------------------------------------------------------------------------
# Tokenisers


def _lowered_and_pieces(lines: DataFrame, stop_words: DataFrame, keep: tuple[str, ...]):
    words = T.stop_list(stop_words)
    lowered = R.spread(lines).select(*keep, F.lower("value").alias("_low")).where(F.col("_low") != "")
    folded = T.punctuation_to_space(T.remove_padded_words(F.col("_low"), words))
    return lowered, T.split_spaces_dropping_trailing(folded)


def word_count_line_words(lines: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The words of every non-empty line under the word count rules, as an array ``words``."""
    lowered, pieces = _lowered_and_pieces(lines, stop_words, keep)
    return lowered.select(*keep, pieces.alias("words"))


def word_count_words(lines: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of every non-empty line under the word count rules (column ``word``).

    ``keep`` names input columns carried next to each word.  The generator wraps the split
    expression itself rather than a projected array column, which lets Spark fuse the fold, the
    split and the explode into one compiled stage.
    """
    lowered, pieces = _lowered_and_pieces(lines, stop_words, keep)
    return lowered.select(*keep, F.explode(pieces).alias("word"))


def term_tokens(lines: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Surviving tokens under the term frequency rules (column ``word``).

    Upper-casing and punctuation deletion run once per line, before the split; neither can add or
    remove a space, so the tokens are the same as when each piece is treated on its own.  Stop
    words leave through an anti join with the upper-cased list.
    """
    cleaned = T.delete_punctuation(F.upper("value"))
    tokens = R.spread(lines).select(*keep, F.explode(T.split_spaces(cleaned)).alias("word"))
    trimmed = F.trim("word")
    tokens = tokens.where((trimmed != "") & ~trimmed.isin(*T.PUNCTUATION))
    stop = stop_words.select(F.upper("word").alias("stop"))
    return R.exclude_values(tokens, F.trim("word"), stop, "stop")


# ---------------------------------------------------------------------------------------------
# Jobs on DataFrames


def word_counts(lines: DataFrame, stop_words: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Every word of the word count with its number of occurrences (word, count).

    Inner empty pieces (two spaces in a row) count as the word ''; ``keep_empty=False`` drops them.
    """
    words = word_count_words(lines, stop_words)
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return R.count_by(words, "word")


def word_count(
    lines: DataFrame, stop_words: DataFrame, k: int | None = 100, keep_empty: bool = True
) -> DataFrame:
    """The ``k`` most frequent words, most frequent first, ties by word (all words if k is None)."""
    return R.top_k(word_counts(lines, stop_words, keep_empty), [F.desc("count"), F.asc("word")], k)


def word_search(lines: DataFrame, stop_words: DataFrame, needles: list[str]) -> DataFrame:
    """Words of the word count holding every needle, most frequent first; no limit.

    The needle filter runs on the tokens, before the shuffle of the count.
    """
    words = word_count_words(lines, stop_words).where(T.contains_all(F.col("word"), needles))
    return R.count_by(words, "word").orderBy(F.desc("count"), F.asc("word"))


def line_frequency(lines: DataFrame, stop_words: DataFrame, k: int | None = 100) -> DataFrame:
    """The most repeated whole lines, upper-cased (line, count).

    Lines equal to a punctuation mark or to a space-padded stop word (exact, case-sensitive, no
    trimming) are dropped first.
    """
    kept = lines.where(~F.col("value").isin(*T.PUNCTUATION))
    padded = stop_words.select(F.concat(F.lit(" "), F.col("word"), F.lit(" ")).alias("padded"))
    kept = R.exclude_values(kept, F.col("value"), padded, "padded")
    counts = R.count_by(kept.select(F.upper("value").alias("line")), "line")
    return R.top_k(counts, [F.desc("count"), F.asc("line")], k)


def term_frequency(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Ranked vocabulary: position, word, count and frequency = count / surviving tokens.

    Positions run 0..n-1 by descending count, ties by word.  Frequencies sum to 1; empty input
    gives no rows.  The count table is stored once, so the corpus is tokenised in a single pass
    although the total, the position histogram and the rows all read the counts.
    """
    counts = materialize(R.count_by(term_tokens(lines, stop_words), "word"))
    with_share = R.share_of_total(counts, "count", name="frequency", stored=True)
    positioned = R.with_position(with_share, "count", "word")
    return positioned.select("position", "word", "count", "frequency")


def term_frequency_by_work(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Term frequency within each work: work_id, word, count, frequency (per-work shares sum to 1).

    The per-work total is a window sum over the count table - one row per (work, word), already
    reduced by the aggregation - so the corpus is read once.
    """
    counts = R.count_by(term_tokens(lines, stop_words, keep=("work_id",)), "work_id", "word")
    total = F.sum("count").over(Window.partitionBy("work_id"))
    return counts.select("work_id", "word", "count", (F.col("count") / total).alias("frequency"))


def tfidf_by_work(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """TF-IDF with works as documents: tf = per-work frequency, idf = ln(D / df).

    D is the number of works with at least one surviving token (a scalar subquery); df(w) is the
    number of such works holding w.  The per-work frequency table is stored once and feeds D, df
    and the rows, so the corpus is tokenised in a single pass.
    """
    tf = materialize(term_frequency_by_work(lines, stop_words))
    n_docs = tf.agg(F.countDistinct("work_id")).scalar()
    df_w = tf.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    idf = df_w.select("word", F.ln(n_docs.cast("double") / F.col("_df")).alias("idf"))
    return tf.join(idf, "word").select(
        "work_id",
        "word",
        F.col("frequency").alias("tf"),
        "idf",
        (F.col("frequency") * F.col("idf")).alias("tfidf"),
    )


def similar_works(lines: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` works closest to each work by the cosine of their TF-IDF weights: work_id, rank, other_work_id, similarity.

    Words that all works share weigh nothing.  Only works with a similarity above 0 count, ties go to
    the smaller id.
    """
    weights = tfidf_by_work(lines, stop_words).where(F.col("tfidf") > 0)
    near = nearest_by_cosine(weights.select(F.col("work_id").alias("item"), F.col("word").alias("term"), F.col("tfidf").alias("weight")), k)
    return near.select(F.col("item").alias("work_id"), "rank", F.col("other").alias("other_work_id"), "similarity")


def play_topics(lines: DataFrame, stop_words: DataFrame, topics: int = 12) -> DataFrame:
    """Topics of lines that keep to a subject: topic, word and weight for every surviving token (term frequency rules)."""
    tokens = term_tokens(lines, stop_words, keep=("line_id",))
    return learn_topics(tokens.select(F.col("line_id").alias("text"), "word"), topics)


def top_words_by_work(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent surviving words of each work (term frequency rules), ranked 1..k.

    Ties within a work are ordered by word.  The window runs over the count table, one partition
    per work holding that work's vocabulary, never its tokens.
    """
    counts = R.count_by(term_tokens(lines, stop_words, keep=("work_id",)), "work_id", "word")
    w = Window.partitionBy("work_id").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("work_id", "rank", "word", "count")


def speaker_shares(lines: DataFrame) -> DataFrame:
    """Speeches, spoken lines and words of each speaker of each work, and the speaker's share of the work's words.

    A speech runs from a speaker tag ('  FIRST LORD.') to the next tag or the end of the work; lines
    before the first tag belong to nobody.  Words are runs without space, tab or carriage return.
    """
    name = F.regexp_extract("value", r"^  ([A-Z]+(?: [A-Z]+)*)\.\z", 1)
    marked = R.spread(lines).select(
        "work_id", "line_id", F.when(name != "", name).alias("speaker"),
        F.when(name == "", F.regexp_count("value", F.lit(r"[^ \t\r]+"))).otherwise(0).alias("words"),
    ).select("*", F.col("speaker").isNotNull().alias("_tag"), F.col("speaker").isNull().alias("_spoken"))
    speeches = Q.attach_to_anchor(marked, "work_id", "line_id", "_tag", "_spoken", anchor="speech").where(
        F.col("speech").isNotNull()
    ).groupBy("work_id", "speech").agg(
        F.max("speaker").alias("speaker"), F.count_if(F.col("words") > 0).alias("lines"), F.sum("words").alias("words")
    )
    speakers = speeches.groupBy("work_id", "speaker").agg(
        F.count("*").alias("speeches"), F.sum("lines").alias("lines"), F.sum("words").alias("words")
    )
    share = F.try_divide(F.col("words"), F.sum("words").over(Window.partitionBy("work_id")))
    return speakers.withColumn("word_share", share)


def vocabulary_size(lines: DataFrame, stop_words: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct surviving words per work, plus one row (work_id null) for all works.

    One HyperLogLog sketch per work (relative standard error about 1.04 / sqrt(2^lg_k), 0.8% at
    the default), and the overall count from the union of those sketches, so the tokens are
    aggregated once.  The per-work sketches (one small row per work) are stored before both
    outputs read them.
    """
    per_work = materialize(
        term_tokens(lines, stop_words, keep=("work_id",)).groupBy("work_id").agg(
            F.hll_sketch_agg("word", lg_k).alias("_sketch")
        )
    )
    overall = per_work.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(
        F.lit(None).cast("long").alias("work_id"), "_sketch"
    )
    return per_work.unionByName(overall).select(
        "work_id", F.hll_sketch_estimate("_sketch").cast("long").alias("distinct_words")
    )


def word_heavy_hitters(
    lines: DataFrame, stop_words: DataFrame, fraction: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Words holding at least ``fraction`` of all surviving tokens, from a bounded-memory sketch."""
    return K.heavy_hitters(term_tokens(lines, stop_words), "word", fraction, error)


# ---------------------------------------------------------------------------------------------
# Jobs over the tables of a data folder


def _plays(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "play_lines"), read_table(spark, folder, "stop_words")


def speaker_shares_query(spark: SparkSession, folder: str) -> DataFrame:
    return speaker_shares(read_table(spark, folder, "play_lines"))


def word_count_top_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words of all play lines."""
    return word_count(*_plays(spark, folder), k=100)


def word_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words containing both 'me' and 'think', most frequent first."""
    return word_search(*_plays(spark, folder), needles=["me", "think"])


def line_frequency_top_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most repeated upper-cased lines."""
    return line_frequency(*_plays(spark, folder), k=100)


RANKED_VOCABULARY_SCHEMA = "position long, word string, count long, frequency double"


def term_frequency_ranking_query(spark: SparkSession, folder: str, target: str | None = None, mode: str = "error") -> DataFrame:
    """The ranked vocabulary of all play lines, written as 10 headerless CSV files and read back.

    ``target`` names the output folder, and ``mode="overwrite"`` lets this run replace what an earlier one
    left there; without a name the files go to a fresh folder under the checkpoint folder.  Returning
    the stored rows means the ranking is computed once, by the write.
    """
    target = target or work_path(spark, "ranked-vocabulary")
    io.write_csv(term_frequency(*_plays(spark, folder)), target, shards=10, mode=mode)
    return io.read_csv_rows(spark, target, RANKED_VOCABULARY_SCHEMA)


def term_frequency_by_work_query(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequency within each work."""
    return term_frequency_by_work(*_plays(spark, folder))


def tfidf_by_work_query(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of each word in each work."""
    return tfidf_by_work(*_plays(spark, folder))


def play_topics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve topics of the short plays."""
    return play_topics(read_table(spark, folder, "scene_lines"), read_table(spark, folder, "stop_words"))


def similar_works_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five plays closest to each play in vocabulary."""
    return similar_works(*_plays(spark, folder))


def top_words_by_work_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each work."""
    return top_words_by_work(*_plays(spark, folder), k=10)


def vocabulary_size_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct words per work and overall."""
    return vocabulary_size(*_plays(spark, folder))


def word_heavy_hitters_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words with at least 0.5% of all surviving tokens."""
    return word_heavy_hitters(*_plays(spark, folder))


def normalize_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each play line lower-cased with '.,:;' turned into spaces."""
    lines = read_table(spark, folder, "play_lines")
    return lines.select("line_id", T.normalize_text(F.col("value"), "lower", "space").alias("text"))


def remove_stop_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each play line with its space-padded stop words removed."""
    lines, stop_words = _plays(spark, folder)
    words = T.stop_list(stop_words)
    return R.spread(lines).select("line_id", T.remove_padded_words(F.col("value"), words).alias("text"))


def explode_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated piece of each play line, with its 0-based position."""
    lines = read_table(spark, folder, "play_lines")
    return lines.select(
        "line_id", "work_id", F.posexplode(T.split_spaces(F.col("value"))).alias("pos", "token")
    )


def exclude_values_query(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines whose space-trimmed text is neither a punctuation mark nor a stop word."""
    lines, stop_words = _plays(spark, folder)
    kept = lines.where(~F.trim("value").isin(*T.PUNCTUATION))
    return R.exclude_values(kept, F.trim("value"), stop_words, "word")


def drop_blank_query(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines that are not empty and not made only of spaces."""
    lines = read_table(spark, folder, "play_lines")
    return lines.where(~T.is_blank(F.col("value")))


def contains_all_query(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines holding both 'me' and 'think'."""
    lines = read_table(spark, folder, "play_lines")
    return lines.where(T.contains_all(F.col("value"), ["me", "think"]))


def project_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines with the work renamed to title and the line length in code points."""
    lines = read_table(spark, folder, "play_lines")
    return lines.select(
        "line_id", F.col("work").alias("title"), "line_no", T.char_count(F.col("value")).alias("n_chars")
    )


def union_all_query(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines followed by log lines, as one column of text; repeats kept."""
    plays = read_table(spark, folder, "play_lines").select("value")
    logs = read_table(spark, folder, "log_lines").select("value")
    return R.union_all(plays, logs)


# ---------------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL.  DuckDB's case mapping differs from the JVM's for a few letters
# ('ß' and the 'ﬁ' ligature upper-case to 'SS' and 'FI' in Spark, 'İ' lower-cases to 'i' plus a
# combining dot), so the statements spell those out before calling upper/lower.

_DUCK_LOWER = "lower(replace(value, 'İ', 'i' || chr(775)))"
_DUCK_UPPER = "upper(replace(replace(value, 'ß', 'ss'), 'ﬁ', 'fi'))"

_DUCK_WORDS = f"""
  sw AS (SELECT coalesce(list(' ' || word || ' ' ORDER BY list_pos), []) AS pads FROM stop_words),
  low AS (SELECT {_DUCK_LOWER} AS v FROM play_lines),
  folded AS (
    SELECT rtrim(translate(list_reduce(list_prepend(v, pads), lambda a, w: replace(a, w, ' ')),
                           '.,:;', '    '), ' ') AS s
    FROM low, sw WHERE v <> ''),
  words AS (SELECT unnest(string_split(s, ' ')) AS word FROM folded WHERE s <> '')
"""

WORD_COUNT_TOP_SQL = f"""
WITH {_DUCK_WORDS}
SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNT_ALL_SQL = f"""
WITH {_DUCK_WORDS}
SELECT word, count(*) AS count FROM words GROUP BY word
"""

WORD_SEARCH_SQL = f"""
WITH {_DUCK_WORDS}
SELECT word, count(*) AS count FROM words
WHERE contains(word, 'me') AND contains(word, 'think')
GROUP BY word ORDER BY count DESC, word
"""

LINE_FREQUENCY_TOP_SQL = f"""
SELECT {_DUCK_UPPER} AS line, count(*) AS count
FROM play_lines
WHERE value NOT IN ('.', ',', ':', ';')
  AND value NOT IN (SELECT ' ' || word || ' ' FROM stop_words)
GROUP BY line ORDER BY count DESC, line LIMIT 100
"""

_DUCK_TERMS = f"""
  tok AS (
    SELECT work_id, unnest(string_split(translate({_DUCK_UPPER}, '.,:;', ''), ' ')) AS word
    FROM play_lines),
  kept AS (
    SELECT work_id, word FROM tok
    WHERE trim(word, ' ') <> '' AND trim(word, ' ') NOT IN ('.', ',', ':', ';')
      AND trim(word, ' ') NOT IN (SELECT upper(word) FROM stop_words))
"""

TERM_FREQUENCY_RANKING_SQL = f"""
WITH {_DUCK_TERMS},
  counts AS (SELECT word, count(*) AS count FROM kept GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word) - 1 AS position, word, count,
       count / sum(count) OVER () AS frequency
FROM counts
"""

TERM_FREQUENCY_BY_WORK_SQL = f"""
WITH {_DUCK_TERMS},
  counts AS (SELECT work_id, word, count(*) AS count FROM kept GROUP BY work_id, word)
SELECT work_id, word, count, count / sum(count) OVER (PARTITION BY work_id) AS frequency
FROM counts
"""

TFIDF_BY_WORK_SQL = f"""
WITH {_DUCK_TERMS},
  counts AS (SELECT work_id, word, count(*) AS count FROM kept GROUP BY work_id, word),
  tf AS (SELECT work_id, word, count / sum(count) OVER (PARTITION BY work_id) AS tf FROM counts),
  d AS (SELECT count(DISTINCT work_id) AS n FROM counts),
  df AS (SELECT word, count(*) AS df FROM counts GROUP BY word)
SELECT tf.work_id, tf.word, tf.tf, ln(d.n / df.df) AS idf, tf.tf * ln(d.n / df.df) AS tfidf
FROM tf JOIN df USING (word), d
"""

SIMILAR_WORKS_SQL = f"""
WITH {_DUCK_TERMS},
  counts AS (SELECT work_id, word, count(*) AS count FROM kept GROUP BY work_id, word),
  tf AS (SELECT work_id, word, count / sum(count) OVER (PARTITION BY work_id) AS tf FROM counts),
  df AS (SELECT word, ln((SELECT count(DISTINCT work_id) FROM counts) / count(*)) AS idf FROM counts GROUP BY word),
  w AS (SELECT work_id, word, tf * idf AS weight FROM tf JOIN df USING (word) WHERE idf > 0),
  unit AS (SELECT work_id, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY work_id)) AS weight FROM w),
  pairs AS (SELECT a.work_id, b.work_id AS other_work_id, sum(a.weight * b.weight) AS similarity
            FROM unit a JOIN unit b ON a.word = b.word AND a.work_id <> b.work_id GROUP BY ALL),
  ranked AS (SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY round(similarity, 12) DESC, other_work_id) AS INTEGER) AS rank,
                    other_work_id, similarity FROM pairs WHERE similarity > 0)
SELECT * FROM ranked WHERE rank <= 5
"""

SPEAKER_SHARES_SQL = r"""
WITH l AS (SELECT work_id, line_id, value, regexp_matches(value, '^  [A-Z]+( [A-Z]+)*\.$') AS tag FROM play_lines),
  s AS (SELECT *, sum(CAST(tag AS INTEGER)) OVER (PARTITION BY work_id ORDER BY line_id) AS speech,
               CASE WHEN tag THEN 0 ELSE len(regexp_extract_all(value, '[^ \t\r]+')) END AS n FROM l),
  p AS (SELECT work_id, speech, max(CASE WHEN tag THEN value[3:-2] END) AS speaker, count(*) FILTER (n > 0) AS lines, sum(n) AS words
        FROM s WHERE speech > 0 GROUP BY work_id, speech),
  t AS (SELECT work_id, speaker, count(*) AS speeches, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(words) AS BIGINT) AS words
        FROM p GROUP BY work_id, speaker)
SELECT *, words / nullif(sum(words) OVER (PARTITION BY work_id), 0) AS word_share FROM t
"""

TOP_WORDS_BY_WORK_SQL = f"""
WITH {_DUCK_TERMS},
  counts AS (SELECT work_id, word, count(*) AS count FROM kept GROUP BY work_id, word),
  ranked AS (SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY count DESC, word) AS INTEGER) AS rank,
                    word, count FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""

NORMALIZE_TEXT_SQL = f"""
SELECT line_id, translate({_DUCK_LOWER}, '.,:;', '    ') AS text FROM play_lines
"""

REMOVE_STOP_WORDS_SQL = """
WITH sw AS (SELECT coalesce(list(' ' || word || ' ' ORDER BY list_pos), []) AS pads FROM stop_words)
SELECT line_id, list_reduce(list_prepend(value, pads), lambda a, w: replace(a, w, ' ')) AS text
FROM play_lines, sw
"""

EXPLODE_TOKENS_SQL = """
SELECT line_id, work_id, CAST(generate_subscripts(string_split(value, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(value, ' ')) AS token
FROM play_lines
"""

EXCLUDE_VALUES_SQL = """
SELECT * FROM play_lines
WHERE trim(value, ' ') NOT IN ('.', ',', ':', ';')
  AND trim(value, ' ') NOT IN (SELECT word FROM stop_words)
"""

DROP_BLANK_SQL = """
SELECT * FROM play_lines WHERE value IS NOT NULL AND trim(value, ' ') <> ''
"""

CONTAINS_ALL_SQL = """
SELECT * FROM play_lines WHERE contains(value, 'me') AND contains(value, 'think')
"""

PROJECT_COLUMNS_SQL = """
SELECT line_id, work AS title, line_no, CAST(length(value) AS INTEGER) AS n_chars FROM play_lines
"""

UNION_ALL_SQL = """
SELECT value FROM play_lines UNION ALL SELECT value FROM log_lines
"""
