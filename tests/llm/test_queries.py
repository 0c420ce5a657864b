"""Tests for the corpus queries and pipeline on typical, edge-case and empty tables."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.corpus import SCHEMAS, read_table
from tillhouse.plain_sql import get_plain_sql
from tillhouse.session import materialize

QUERIES_WITH_SQL = [
    queries.quality_rule_verdicts,
    queries.url_verdicts,
    queries.nearest_embeddings,
]
PER_DOCUMENT_QUERIES = [queries.cross_entropy_scores, queries.quality_scores]
OTHER_QUERIES = [
    queries.repeated_text_removal,
    queries.near_duplicate_components,
    queries.packed_pieces,
]


def texts_of(documents):
    return collect_tuples(documents.select("doc_id", "text"))


@pytest.fixture(params=["typical", "odd"])
def data_dir(request, corpus_dirs):
    return corpus_dirs[request.param]


@pytest.fixture
def texts(spark, data_dir):
    return texts_of(read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(get_plain_sql(query))
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_repeated_text_removal_reports_counts_and_hashes(spark, data_dir, texts):
    expected = []
    for doc_id, kept_bytes, spans in brute_force.remove_duplicate_spans(texts, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_text_removal(spark, data_dir), expected)


def test_near_duplicate_components_match_brute_force(spark, data_dir, texts):
    assert_rows_equal(
        queries.near_duplicate_components(spark, data_dir),
        brute_force.components(texts, 85),
    )


def test_packing_is_valid_and_near_optimal(spark, data_dir, texts, tokenizer):
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    n_sequences = brute_force.assert_valid_packing(
        packed_rows, brute_force.pieces(texts, tokenizer, 2048), 2048
    )
    assert n_sequences <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 2


def test_source_mixture_matches_target_weights(spark, corpus_dirs):
    mixture_df = queries.source_mixture(spark, corpus_dirs["typical"])
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 0.6, "books": 0.25, "reference": 0.15}, abs=0.02
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_edge_case_documents_get_finite_scores(spark, corpus_dirs, query):
    scored_df = (
        query(spark, corpus_dirs["odd"]).filter(F.abs("score") < 100).select("doc_id")
    )
    assert_rows_equal(
        scored_df,
        collect_tuples(
            read_table(spark, corpus_dirs["odd"], "documents").select("doc_id")
        ),
    )


@pytest.mark.parametrize(
    "query",
    [*QUERIES_WITH_SQL, *PER_DOCUMENT_QUERIES, *OTHER_QUERIES, queries.source_mixture],
)
def test_query_returns_no_rows_for_empty_tables(spark, corpus_dirs, query):
    assert query(spark, corpus_dirs["empty"]).collect() == []


def test_pipeline_handles_empty_corpus(spark, corpus_dirs):
    assert corpus_pipeline.run(spark, corpus_dirs["empty"]).collect() == []


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dirs, tokenizer
):
    documents = read_table(spark, corpus_dirs["odd"], "documents")
    null_id_df = documents.filter("doc_id % 9 = 0").withColumn(
        "doc_id", lit(None).cast("long")
    )
    results = [
        with_conflicting_columns(
            documents.union(documents.filter("doc_id % 7 = 0")).union(null_id_df)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dirs["odd"]), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduped, trimmed, mixed = map(texts_of, results[:-1])

    assert set(filtered) < set(raw) and all(
        len(text.split()) >= 20 for _, text in filtered
    )
    expected_deduped = {
        row
        for row, (*_, is_kept) in zip(
            filtered, brute_force.components(filtered, 80), strict=True
        )
        if is_kept
    }
    assert sorted(deduped, key=repr) == sorted(expected_deduped, key=repr) and len(
        deduped
    ) < len(set(filtered))
    expected_trimmed = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, kept_bytes, _ in brute_force.remove_duplicate_spans(deduped, 50)
    ]
    assert sorted(trimmed, key=repr) == sorted(
        (row for row in expected_trimmed if row[1]), key=repr
    ) and set(trimmed) != set(deduped)
    assert results[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) <= set(trimmed)
    brute_force.assert_valid_packing(
        results[-1].collect(), brute_force.pieces(mixed, tokenizer, 2048), 2048
    )
