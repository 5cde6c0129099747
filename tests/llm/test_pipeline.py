"""Tests for the corpus pipeline. The test corpus and its single toxic term are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_table,
    make_documents_df,
    random_paragraphs,
    random_text,
    make_dirty_documents_df,
)
from tests.support import to_multiset
from tradesieve.llm import queries
from tradesieve.session import materialize_as_parquet

BENCHMARK_QUESTION = random_text(random.Random(0), 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a corpus directory in which every fifth document is toxic and the last is an exact duplicate."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    toxic_labels = [int(doc_id % 5 == 0) for doc_id in range(200)]
    texts = [random_text(rng, 40) + " splurg" * 2 * label for label in toxic_labels]
    table = make_documents_table([*texts, texts[1]])
    table = table.append_column("lang", pa.repeat("xx", 201)).append_column(
        "n_chars", pa.repeat(1, 201)
    )
    pq.write_table(table, path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": toxic_labels}), path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_removes_only_targeted_documents(spark, folder):
    rng = random.Random(2)
    multiline_text = "\n".join(random_paragraphs(rng, 12))
    single_line_text = random_text(rng, 200)
    cases = {
        "clean": multiline_text,
        "original": single_line_text,
        "toxic": f"{random_text(rng, 40)} splurg splurg",
        "copy": multiline_text,
        "quoting": "\n".join([*random_paragraphs(rng, 20), multiline_text]),
        "near copy": f"{single_line_text} more",
        "leak": f"{random_text(rng, 50)} {BENCHMARK_QUESTION}",
    }
    ids = {name: doc_id for doc_id, name in enumerate(cases)}
    docs_df = make_dirty_documents_df(
        spark, [*cases.values(), *EDGE_CASE_TEXTS]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_dtypes = docs_df.dtypes
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (_, stage), case in zip(
        corpus_pipeline.STAGES, ["toxic", "copy", "near copy", "leak"]
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder))
        expected_ids.remove(ids[case])
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    actual = collect_by_id(docs_df, "text", "n_chars", "row")
    deduplicated_text = actual[ids["quoting"]][0]
    assert (
        actual[ids["clean"]]
        == actual[None]
        == (multiline_text, len(multiline_text), "extra")
    )
    assert actual[ids["quoting"]][1] == len(deduplicated_text) < len(cases["quoting"])
    tokens = collect_by_id(
        corpus_pipeline.tokenize(spark, docs_df, folder), "n_tokens", "token_ids"
    )
    assert tokens.keys() == expected_ids and all(
        count == len(token_ids) for count, token_ids in tokens.values()
    )


def test_run_applies_stages_to_corpus_directory(spark, folder):
    assert collect_by_id(corpus_pipeline.run(spark, folder), "n_tokens").keys() == {
        n for n in range(200) if n % 5
    }


def test_line_dedup_materializes_on_sample_corpus(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    deduplicated_df = materialize_as_parquet(
        corpus_pipeline.cut_repeated_lines(spark, docs_df, data_root / "sf0.01")
    )
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and 0.9 * docs_df.count() < deduplicated_df.count() < docs_df.count()
    )
    assert deduplicated_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.benchmark_contamination]
)
def test_queries_match_reference_sql(spark, data_root, query):
    result_df = query(spark, data_root / "sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(
                str(data_root / "sf0.001" / f"{name}.parquet")
            ).create_view(name)
        expected = conn.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())
