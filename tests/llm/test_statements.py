"""Tests that the vector code and manifest reports match their reference SQL run in DuckDB."""

import duckdb
import pytest

from daymark.llm.reports import compressed_vectors, manifest_proofs
from daymark.plans.statements import load_statement
from tests.support import assert_table


@pytest.mark.parametrize(
    ("report", "table"),
    [(compressed_vectors, "embeddings"), (manifest_proofs, "documents")],
)
def test_report_matches_reference_sql(spark, sample, report, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(report.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_table(report(spark, sample), expected)
