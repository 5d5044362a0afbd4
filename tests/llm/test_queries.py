"""Tests for the queries: parity with their reference SQL on the sample tables, and handling of empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.definitions import load_sql_definition
from kerbline.llm import queries
from tests.support import assert_same_rows, get_physical_plan, run_sql

QUERIES_WITH_REFERENCE_SQL = {
    "similar_documents": queries.similar_documents,
    "benchmark_overlap": queries.benchmark_overlap,
    "nearest_embeddings": queries.nearest_embeddings,
    "base_license_phrases": queries.license_mentions,
    "fitting_url_rules": queries.url_verdicts,
}
OTHER_QUERIES = [
    queries.repeated_passages,
    queries.document_languages,
    queries.document_shards,
    queries.piece_round_trip,
]


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(load_sql_definition(name), sample_dir)
    assert expected.num_rows
    assert_same_rows(
        QUERIES_WITH_REFERENCE_SQL[name](spark, sample_dir).select(
            *expected.column_names
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_REFERENCE_SQL.values(), *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [queries.piece_round_trip, queries.license_mentions])
def test_per_document_queries_run_in_one_pass_without_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Exchange" not in plan and plan.count(") MapInArrow") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
