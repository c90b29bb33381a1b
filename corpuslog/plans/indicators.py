"""Jobs over a municipal GDP-per-capita table read from CSV as text.

Input ``indicator_rows``: the nine text columns id, nome, descricao, classe, pib, valor, geom,
ano, uf, exactly as a CSV reader with a header returns them.  Numbers are read with
``functions.numbers.decimal_value``; classes and other keys are compared as stored text.  Rows
sharing an id are identical copies: jobs that say so drop them first with ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions.numbers import decimal_value
from corpuslog.operators import relational as R
from corpuslog.operators import sketches as K
from corpuslog.session import work_path
from corpuslog.sources.files import read_parquet, read_table

INDICATOR_COLUMNS = ("id", "nome", "descricao", "classe", "pib", "valor", "geom", "ano", "uf")
SHOWN_COLUMNS = ("id", "nome", "classe", "pib", "valor", "ano", "uf")
MEAN_ORDINAL = 5


# ---------------------------------------------------------------------------------------------
# Jobs on DataFrames


def with_pib_value(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pib_value", decimal_value(F.col("pib")))


def extreme_rows(rows: DataFrame, skip_nulls: bool = True) -> DataFrame:
    """The whole rows (without geom) with the lowest and highest numeric pib, labelled.

    ``skip_nulls=False`` lets a row without a number be the lowest, as a plain ascending sort
    of the raw column would.
    """
    valued = with_pib_value(rows.drop("geom"))
    out = R.extreme_rows(valued, F.col("pib_value"), skip_nulls=skip_nulls)
    return out.select("label", *[c for c in INDICATOR_COLUMNS if c != "geom"])


def column_mean(rows: DataFrame, ordinal: int = MEAN_ORDINAL, strict: bool = False) -> DataFrame:
    """Mean of the column at ``ordinal`` over rows where it is a number; also row counts.

    ``strict=True`` fails the job when any row holds no number, or when there is no row at all.
    """
    value = decimal_value(F.col(f"`{rows.columns[ordinal]}`"))
    out = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("numeric_rows"), F.avg(value).alias("mean")
    )
    if strict:
        ok = (F.col("rows") > 0) & (F.col("rows") == F.col("numeric_rows"))
        out = out.withColumn(
            "mean", F.when(ok, F.col("mean")).otherwise(F.raise_error(F.lit("column holds a value that is no number")))
        )
    return out


def class_top(rows: DataFrame, value: str = "3", k: int = 10, numeric: bool = True) -> DataFrame:
    """The ``k`` rows of one class (exact text) with the highest pib; rows without one last.

    ``numeric=False`` orders the raw pib text instead ("9" > "20" > "100").
    """
    shown = R.drop_columns(rows, "geom", "descricao")
    in_class = with_pib_value(R.filter_equals(shown, "classe", value))
    key = F.col("pib_value") if numeric else F.col("pib")
    top = R.top_k(in_class, [key.desc_nulls_last(), F.asc("id")], k)
    return top.select(*SHOWN_COLUMNS)


def indicator_report(rows: DataFrame, class_value: str = "3", k: int = 10) -> DataFrame:
    """The GDP report as one table: section, rank, id, value.

    Sections: 'lowest' and 'highest' pib rows, 'valor_mean' (the mean of the sixth column, id
    null) and 'class_top' (rank 1..k of class ``class_value`` by descending pib).
    """
    valued = with_pib_value(rows).withColumn("_valor", decimal_value(F.col(f"`{rows.columns[MEAN_ORDINAL]}`")))
    # Lowest, highest and the mean in one aggregation pass over the rows.
    pair = F.struct("id", "pib_value")
    has_pib = F.col("pib_value").isNotNull()
    summary = valued.agg(
        F.min_by(F.when(has_pib, pair), F.when(has_pib, F.col("pib_value"))).alias("lowest"),
        F.max_by(F.when(has_pib, pair), F.when(has_pib, F.col("pib_value"))).alias("highest"),
        F.avg("_valor").alias("mean"),
    )
    sections = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("lowest").alias("section"), F.col("lowest.id").alias("id"), F.col("lowest.pib_value").alias("value"), F.col("lowest").isNotNull().alias("keep")),
                F.struct(F.lit("highest").alias("section"), F.col("highest.id").alias("id"), F.col("highest.pib_value").alias("value"), F.col("highest").isNotNull().alias("keep")),
                F.struct(F.lit("valor_mean").alias("section"), F.lit(None).cast("string").alias("id"), F.col("mean").alias("value"), F.lit(True).alias("keep")),
            )
        ).alias("_s")
    ).where("_s.keep")
    head = sections.select("_s.section", F.lit(1).alias("rank"), "_s.id", "_s.value")
    in_class = R.filter_equals(valued, "classe", class_value)
    top = R.ranked(in_class, [F.desc_nulls_last("pib_value"), F.asc("id")], k).select(
        F.lit("class_top").alias("section"), "rank", "id", F.col("pib_value").alias("value")
    )
    return head.unionByName(top).withColumn("rank", F.col("rank").cast("int"))


def pib_stats_by_class(rows: DataFrame) -> DataFrame:
    """Per stored classe (null a group): rows, numeric rows, min, max and mean pib."""
    valued = with_pib_value(rows.dropDuplicates(["id"]))
    return valued.groupBy("classe").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("pib_value").alias("numeric_rows"),
        F.min("pib_value").alias("min_pib"),
        F.max("pib_value").alias("max_pib"),
        F.avg("pib_value").alias("mean_pib"),
    )


def repaired_name(name: Column) -> Column:
    """A name in upper case, after undoing UTF-8 text that was read as ISO-8859-1 ('SÃ£o' is 'São')."""
    single_bytes = name.rlike(r"^[\x00-\xFF]*\z")
    reread = F.when(single_bytes, F.try_validate_utf8(F.encode(name, "ISO-8859-1").cast("string")))
    return F.upper(F.trim(F.coalesce(reread, name)))


def municipality_growth(rows: DataFrame) -> DataFrame:
    """Yearly growth of GDP per capita of each municipality between its first and last year with a positive number.

    A municipality is a repaired name in a state.  Names that stand for several places, which shows by two
    rows in one year, are left out, as are places with a single year.
    """
    kept = rows.select("id", "nome", "uf", "ano", "pib").distinct().where(F.col("uf").isNotNull() & F.col("ano").rlike(r"^[0-9]{4}\z"))
    valued = kept.select(repaired_name(F.col("nome")).alias("nome"), "uf", F.col("ano").cast("int").alias("year"), decimal_value(F.col("pib")).alias("pib"))
    yearly = valued.groupBy("nome", "uf", "year").agg(F.count("*").alias("rows"), F.max("pib").alias("pib"))
    known = F.struct("year", "pib")
    spans = yearly.groupBy("nome", "uf").agg(
        F.max("rows").alias("rows"), F.min(F.when(F.col("pib") > 0, known)).alias("first"), F.max(F.when(F.col("pib") > 0, known)).alias("last")
    ).where("rows = 1 and last.year > first.year")
    growth = F.pow(F.col("last.pib") / F.col("first.pib"), 1 / (F.col("last.year") - F.col("first.year"))) - 1
    return spans.select("nome", "uf", F.col("first.year").alias("first_year"), F.col("last.year").alias("last_year"), growth.alias("growth"))


def state_gdp_panel(rows: DataFrame) -> DataFrame:
    """Per stored uf and ano: municipalities, total GDP, GDP per person, growth and share of the year's total.

    Rows with a uf and with pib and valor above 0 take part; a row's people are 1000 * valor / pib.
    Growth compares with the same uf in the year before, null if there is none or ano is no whole number.
    """
    valued = rows.dropDuplicates(["id"]).select(
        "uf", "ano", decimal_value(F.col("pib")).alias("pib"), decimal_value(F.col("valor")).alias("valor")
    ).where("uf is not null and pib > 0 and valor > 0")
    totals = valued.groupBy("uf", "ano").agg(
        F.count("*").alias("municipalities"), F.sum("valor").alias("gdp"), F.sum(1000 * F.col("valor") / F.col("pib")).alias("people")
    )
    number = decimal_value(F.col("ano"))
    year = F.when(number == F.floor(number), number.cast("long"))
    before = F.sum("gdp").over(Window.partitionBy("uf").orderBy("year").rangeBetween(-1, -1))
    return totals.withColumn("year", year).select(
        "uf", "ano", "municipalities", "gdp", (1000 * F.col("gdp") / F.col("people")).alias("gdp_per_capita"),
        F.when(F.col("year").isNotNull(), F.col("gdp") / before - 1).alias("growth"),
        (F.col("gdp") / F.sum("gdp").over(Window.partitionBy("ano"))).alias("share"),
    )


def pib_rank_within_state(rows: DataFrame) -> DataFrame:
    """Rank by pib within (uf, ano): 1 + rows with a strictly greater pib (ties share a rank).

    Uses ``rank_within``, which cuts a large state-year into balanced chunks instead of sorting it
    in one window task; null uf is a group of its own.
    """
    valued = with_pib_value(rows.dropDuplicates(["id"])).where(F.col("pib_value").isNotNull())
    ranked = R.rank_within(valued.select("id", "uf", "ano", "pib_value"), ["uf", "ano"], "pib_value")
    return ranked.select("id", "uf", "ano", "pib_value", "rank")


def pib_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of pib per year (distinct rows with a number)."""
    valued = with_pib_value(rows.dropDuplicates(["id"])).where(F.col("pib_value").isNotNull())
    agg = valued.groupBy("ano").agg(
        F.count(F.lit(1)).alias("n"), K.quantiles(F.col("pib_value"), [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select("ano", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def quarantine(rows: DataFrame) -> DataFrame:
    """Validate rows; the first failing check names the reason, accepted rows have none.

    Checks in order: 'bad_pib' (no number or negative), 'bad_classe' (not exactly '1'..'5'),
    'bad_valor' (no number), 'bad_ano' (not four digits).
    """
    pib = decimal_value(F.col("pib"))
    reason = (
        F.when(pib.isNull() | (pib < 0), "bad_pib")
        .when(~F.coalesce(F.col("classe").isin("1", "2", "3", "4", "5"), F.lit(False)), "bad_classe")
        .when(decimal_value(F.col("valor")).isNull(), "bad_valor")
        .when(~F.coalesce(F.col("ano").rlike(r"^[0-9]{4}\z"), F.lit(False)), "bad_ano")
    )
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def sort_rows(rows: DataFrame) -> DataFrame:
    """All rows ordered by numeric pib ascending (rows without a number first), then id: ord, id, pib."""
    valued = with_pib_value(rows.select("id", "pib"))
    ordered = R.sorted_positions(valued, [F.asc_nulls_first("pib_value"), F.asc("id")], name="ord")
    return ordered.select("ord", "id", "pib")


# ---------------------------------------------------------------------------------------------
# Jobs over the tables of a data folder


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_rows")


def extreme_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return extreme_rows(_rows(spark, folder))


def column_mean_query(spark: SparkSession, folder: str) -> DataFrame:
    return column_mean(_rows(spark, folder))


def class_top_ten_query(spark: SparkSession, folder: str) -> DataFrame:
    return class_top(_rows(spark, folder), "3", 10)


def cast_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's id, pib as stored, and pib as a double (null when no number)."""
    return with_pib_value(_rows(spark, folder)).select("id", "pib", "pib_value")


def pib_stats_by_class_query(spark: SparkSession, folder: str) -> DataFrame:
    return pib_stats_by_class(_rows(spark, folder))


def municipality_growth_query(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_growth(_rows(spark, folder))


def state_gdp_panel_query(spark: SparkSession, folder: str) -> DataFrame:
    return state_gdp_panel(_rows(spark, folder))


def pib_rank_within_state_query(spark: SparkSession, folder: str) -> DataFrame:
    return pib_rank_within_state(_rows(spark, folder))


def pib_quantiles_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    return pib_quantiles(_rows(spark, folder))


def indicator_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id."""
    return _rows(spark, folder).dropDuplicates(["id"])


def drop_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """The table without geom and descricao; an absent name ('missing') is ignored."""
    return R.drop_columns(_rows(spark, folder), "geom", "descricao", "missing")


def filter_equals_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_equals(_rows(spark, folder), "classe", "3")


def count_by_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_by(_rows(spark, folder), "uf", "classe")


def indicator_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and quarantined rows written in one pass as two folders of one table; read back."""
    target = work_path(spark, "indicator-quarantine")
    classified = quarantine(_rows(spark, folder)).withColumn(
        "outcome", F.when(F.col("accepted"), "clean").otherwise("quarantine")
    )
    classified.write.mode("error").partitionBy("outcome").parquet(target)
    return read_parquet(spark, target).select("id", "accepted", "reason")


def sort_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return sort_rows(_rows(spark, folder))


# ---------------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL

_DUCK_NUM = (
    "CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"
)
_PIB = _DUCK_NUM.format(c="pib")
_VALOR = _DUCK_NUM.format(c="valor")
_UNIQ = "(SELECT * FROM indicator_rows QUALIFY row_number() OVER (PARTITION BY id) = 1)"

EXTREME_ROWS_SQL = f"""
WITH v AS (SELECT *, {_PIB} AS pv FROM indicator_rows WHERE {_PIB} IS NOT NULL)
(SELECT 'lowest' AS label, id, nome, descricao, classe, pib, valor, ano, uf FROM v ORDER BY pv, id LIMIT 1)
UNION ALL
(SELECT 'highest', id, nome, descricao, classe, pib, valor, ano, uf FROM v ORDER BY pv DESC, id LIMIT 1)
"""

COLUMN_MEAN_SQL = f"SELECT count(*) AS rows, count({_VALOR}) AS numeric_rows, avg({_VALOR}) AS mean FROM indicator_rows"

CLASS_TOP_TEN_SQL = f"""
SELECT id, nome, classe, pib, valor, ano, uf FROM indicator_rows WHERE classe = '3'
ORDER BY {_PIB} DESC NULLS LAST, id LIMIT 10
"""

CAST_COLUMNS_SQL = f"SELECT id, pib, {_PIB} AS pib_value FROM indicator_rows"

PIB_STATS_BY_CLASS_SQL = f"""
SELECT classe, count(*) AS rows, count({_PIB}) AS numeric_rows, min({_PIB}) AS min_pib,
       max({_PIB}) AS max_pib, avg({_PIB}) AS mean_pib
FROM {_UNIQ} GROUP BY classe
"""

STATE_GDP_PANEL_SQL = f"""
WITH v AS (SELECT uf, ano, {_PIB} AS p, {_VALOR} AS g FROM {_UNIQ} WHERE uf IS NOT NULL),
  t AS (SELECT uf, ano, TRY_CAST(ano AS BIGINT) AS year, count(*) AS municipalities, sum(g) AS gdp, sum(1000 * g / p) AS people
        FROM v WHERE p > 0 AND g > 0 GROUP BY uf, ano)
SELECT t.uf, t.ano, t.municipalities, t.gdp, 1000 * t.gdp / t.people AS gdp_per_capita, t.gdp / b.gdp - 1 AS growth,
       t.gdp / sum(t.gdp) OVER (PARTITION BY t.ano) AS share
FROM t LEFT JOIN t b ON b.uf = t.uf AND b.year = t.year - 1
"""

PIB_RANK_WITHIN_STATE_SQL = f"""
WITH v AS (SELECT id, uf, ano, {_PIB} AS pib_value FROM {_UNIQ} WHERE {_PIB} IS NOT NULL)
SELECT id, uf, ano, pib_value, CAST(rank() OVER (PARTITION BY uf, ano ORDER BY pib_value DESC) AS INTEGER) AS rank
FROM v
"""

INDICATOR_DEDUP_SQL = f"SELECT * FROM {_UNIQ}"

DROP_COLUMNS_SQL = "SELECT id, nome, classe, pib, valor, ano, uf FROM indicator_rows"

FILTER_EQUALS_SQL = "SELECT * FROM indicator_rows WHERE classe = '3'"

COUNT_BY_SQL = "SELECT uf, classe, count(*) AS count FROM indicator_rows GROUP BY ALL"

SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_PIB} NULLS FIRST, id) - 1 AS ord, id, pib FROM indicator_rows
"""

INDICATOR_QUARANTINE_SQL = f"""
WITH r AS (SELECT id,
  CASE WHEN {_PIB} IS NULL OR {_PIB} < 0 THEN 'bad_pib'
       WHEN classe IS NULL OR classe NOT IN ('1', '2', '3', '4', '5') THEN 'bad_classe'
       WHEN {_VALOR} IS NULL THEN 'bad_valor'
       WHEN ano IS NULL OR NOT regexp_matches(ano, '^[0-9]{{4}}$') THEN 'bad_ano' END AS reason
  FROM indicator_rows)
SELECT id, reason IS NULL AS accepted, reason FROM r
"""

INDICATOR_REPORT_SQL = f"""
WITH v AS (SELECT *, {_PIB} AS pv FROM indicator_rows),
  lo AS (SELECT 'lowest' AS section, 1 AS rank, id, pv AS value FROM v WHERE pv IS NOT NULL ORDER BY pv, id LIMIT 1),
  hi AS (SELECT 'highest' AS section, 1 AS rank, id, pv AS value FROM v WHERE pv IS NOT NULL ORDER BY pv DESC, id LIMIT 1),
  me AS (SELECT 'valor_mean' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS id, avg({_VALOR}) AS value FROM indicator_rows),
  ct AS (SELECT 'class_top' AS section, row_number() OVER (ORDER BY pv DESC NULLS LAST, id) AS rank, id, pv AS value
         FROM v WHERE classe = '3' ORDER BY pv DESC NULLS LAST, id LIMIT 10)
SELECT section, CAST(rank AS INTEGER) AS rank, id, value FROM (
  SELECT * FROM lo UNION ALL SELECT * FROM hi UNION ALL SELECT * FROM me UNION ALL SELECT * FROM ct)
"""
