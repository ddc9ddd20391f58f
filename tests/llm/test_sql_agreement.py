"""Compare the reports that can be expressed in SQL with their DuckDB reference queries."""

import duckdb
import pytest

from larder.llm import queries, sql
from tests.support import assert_results_equal

STATEMENTS = {
    "repeated_passages": sql.REPEATED_PASSAGES_SQL,
    "near_duplicate_components": sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    "url_verdicts": sql.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, small_data, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
    assert_results_equal(
        getattr(queries, name)(spark, small_data),
        connection.sql(STATEMENTS[name]).to_arrow_table(),
    )
