"""Text jobs against their DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest

from corpuslog.plans import text
from tests.oracle import assert_same, duck

CASES = [
    ("word_count_top", text.word_count_top_query, text.WORD_COUNT_TOP_SQL),
    ("word_search", text.word_search_query, text.WORD_SEARCH_SQL),
    ("line_frequency_top", text.line_frequency_top_query, text.LINE_FREQUENCY_TOP_SQL),
    ("term_frequency_ranking", text.term_frequency_ranking_query, text.TERM_FREQUENCY_RANKING_SQL),
    ("term_frequency_by_work", text.term_frequency_by_work_query, text.TERM_FREQUENCY_BY_WORK_SQL),
    ("tfidf_by_work", text.tfidf_by_work_query, text.TFIDF_BY_WORK_SQL),
    ("similar_works", text.similar_works_query, text.SIMILAR_WORKS_SQL),
    ("speaker_shares", text.speaker_shares_query, text.SPEAKER_SHARES_SQL),
    ("top_words_by_work", text.top_words_by_work_query, text.TOP_WORDS_BY_WORK_SQL),
    ("normalize_text", text.normalize_text_query, text.NORMALIZE_TEXT_SQL),
    ("remove_stop_words", text.remove_stop_words_query, text.REMOVE_STOP_WORDS_SQL),
    ("explode_tokens", text.explode_tokens_query, text.EXPLODE_TOKENS_SQL),
    ("exclude_values", text.exclude_values_query, text.EXCLUDE_VALUES_SQL),
    ("drop_blank", text.drop_blank_query, text.DROP_BLANK_SQL),
    ("contains_all", text.contains_all_query, text.CONTAINS_ALL_SQL),
    ("project_columns", text.project_columns_query, text.PROJECT_COLUMNS_SQL),
    ("union_all", text.union_all_query, text.UNION_ALL_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_text_matches_duckdb(spark, request, folder_fixture, name, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(query(spark, folder), duck(sql, folder))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_all_word_counts_match_duckdb(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines, stop = spark.read.parquet(f"{folder}/play_lines.parquet"), spark.read.parquet(f"{folder}/stop_words.parquet")
    assert_same(text.word_counts(lines, stop), duck(text.WORD_COUNT_ALL_SQL, folder))
