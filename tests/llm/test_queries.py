"""End-to-end tests of the queries and the pipeline on complete data directories."""

import re

import duckdb
import pytest

import corpus_pipeline
from shoptrail.cli import run
from shoptrail.llm import queries
from shoptrail.llm.__main__ import parse_args
from shoptrail.llm.corpus import TABLE_SCHEMAS, read_documents
from tests.llm.texts import EDGE_CASE_ROWS, reference_token_ids, generate_prose
from tests.support import assert_rows_equal, get_physical_plan


def write_corpus(spark, data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", list(filter(queries.stated_sql, queries.QUERIES)))
def test_query_matches_reference_sql(spark, sample_data, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_data}/{name}.parquet'")
    cursor = connection.execute(queries.stated_sql(query))
    result_df = query(spark, sample_data)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(result_df, cursor.fetchall())


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_runs_query_and_saves_result(spark, sample_data, tmp_path):
    run(
        spark,
        parse_args(
            ["document_licenses", "--data", sample_data, "--save", f"{tmp_path}/found"]
        ),
    )
    assert spark.read.parquet(f"{tmp_path}/found").filter("license = 'MIT'").count() > 0


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path, word_tokenizer):
    footer = generate_prose("footer", 12)
    item = generate_prose("item", 25)
    clean_texts = {doc_id: generate_prose(doc_id, 300) for doc_id in range(10, 20)}
    dirty_texts = {
        **{doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in range(10, 15)},
        30: generate_prose(30).replace(" ", "### ") + f"\n{footer}",
        31: clean_texts[15],
        32: clean_texts[16].replace(" ", "  "),
        33: f"{generate_prose(33)} {item} {generate_prose(34)}",
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        *EDGE_CASE_ROWS,
        (17, clean_texts[17]),
    ]
    document_rows = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in rows
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=document_rows, benchmark=[(1, item)]
    )

    docs_df, doc_ids_by_stage = read_documents(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes and not re.search(
            "Python|Arrow", get_physical_plan(result_df)
        )
        result_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    first_stage_ids = sorted([*clean_texts, 17, 31, 32, 33])
    assert doc_ids_by_stage == [
        first_stage_ids,
        first_stage_ids,
        [*clean_texts, 33],
        [*clean_texts],
    ]
    expected_texts = clean_texts | {14: dirty_texts[14]}
    assert_rows_equal(
        docs_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts.values()],
    )

    token_ids = reference_token_ids(word_tokenizer.tokenizer(), expected_texts.values())
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"),
        list(zip(expected_texts, token_ids)),
    )
