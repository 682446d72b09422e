"""Test that each query with DuckDB reference SQL returns the same result as its reference."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.crosscheck import get_reference_sql
from tillhouse.queries import QUERIES

STATEMENTS = {
    name: text for name, query in QUERIES.items() if (text := get_reference_sql(query))
}
WAREHOUSE_JOBS = [
    name for name in STATEMENTS if name.startswith(("bronze_", "silver_", "gold_"))
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_across_partitions(
    spark, awkward_exports, cluster_like, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_exports), STATEMENTS[name], awkward_exports
    )


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_warehouse_job_matches_sql_on_sample_data(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)
