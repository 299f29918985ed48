"""Every query with reference DuckDB SQL returns the same result as that SQL."""

import pytest

from mailquarry.queries.catalog import all_queries, duckdb_sql
from tests.support import assert_same_table, run_duckdb

QUERIES = {name: query for name, query in all_queries().items() if duckdb_sql(query)}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("archive", ["tiny_archive", "awkward_archive"])
def test_query_matches_duckdb_sql(spark, request, archive, name):
    data_dir = request.getfixturevalue(archive)
    query = QUERIES[name]
    expected = run_duckdb(data_dir, duckdb_sql(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir), expected)
