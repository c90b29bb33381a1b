"""Indicator jobs against their DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest

from corpuslog.plans import indicators as I
from tests.oracle import assert_same, duck

CASES = [
    ("extreme_rows", I.extreme_rows_query, I.EXTREME_ROWS_SQL),
    ("column_mean", I.column_mean_query, I.COLUMN_MEAN_SQL),
    ("class_top_ten", I.class_top_ten_query, I.CLASS_TOP_TEN_SQL),
    ("cast_columns", I.cast_columns_query, I.CAST_COLUMNS_SQL),
    ("pib_stats_by_class", I.pib_stats_by_class_query, I.PIB_STATS_BY_CLASS_SQL),
    ("state_gdp_panel", I.state_gdp_panel_query, I.STATE_GDP_PANEL_SQL),
    ("pib_rank_within_state", I.pib_rank_within_state_query, I.PIB_RANK_WITHIN_STATE_SQL),
    ("indicator_dedup", I.indicator_dedup_query, I.INDICATOR_DEDUP_SQL),
    ("drop_columns", I.drop_columns_query, I.DROP_COLUMNS_SQL),
    ("filter_equals", I.filter_equals_query, I.FILTER_EQUALS_SQL),
    ("count_by", I.count_by_query, I.COUNT_BY_SQL),
    ("sort_rows", I.sort_rows_query, I.SORT_ROWS_SQL),
    ("indicator_quarantine", I.indicator_quarantine_query, I.INDICATOR_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_indicators_match_duckdb(spark, request, folder_fixture, name, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(query(spark, folder), duck(sql, folder))


def test_indicator_report_on_table_matches_duckdb(spark, odd):
    rows = spark.read.parquet(f"{odd}/indicator_rows.parquet")
    assert_same(I.indicator_report(rows), duck(I.INDICATOR_REPORT_SQL, odd))
