import pytest

from tabstack.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["texts_without_boilerplate", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
