"""Tests that corpus queries expressible in SQL match their SQL definitions."""

import pytest

from talentlake.definitions import definition
from talentlake.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df
from tests.llm.test_cascade import LOW_QUALITY_TEXTS
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]),
        (None, "1, 2"),
        (None, "1, 2"),
    ]
    make_corpus_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    items = [(10, "1 2"), (9, "2"), (None, "x"), (3, None)]
    make_corpus_df(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.quality_verdicts]
)
def test_corpus_query_matches_sql_definition(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), definition(query.__name__), data_dir)
