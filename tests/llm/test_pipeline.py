"""Tests that each pipeline stage takes effect and each job handles empty and edge-case tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forgelens.llm import queries
from forgelens.llm.personal_data import find_spans, mask
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

JOBS = [
    queries.token_files,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.page_articles,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.packed_sequences,
    queries.personal_data_report,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows(spark, sample, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no_rows")
    for table in ("documents", "labels", "embeddings", "pages"):
        queries.read_table(spark, sample, table).limit(0).write.parquet(
            f"{folder}/{table}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_pipeline_end_to_end_on_sample_documents(spark, sample, tmp_path):
    pieces_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    source_df = queries.read_table(spark, sample, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    filtered, deduped, masked = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[:3]
    )

    labels = queries.read_table(spark, sample, "labels").collect()
    retained = [
        [row.doc_id in filtered for row in labels if row.toxic == label]
        for label in (0, 1)
    ]
    assert sum(retained[0]) > 0.98 * len(retained[0]) and sum(retained[1]) < 0.25 * len(
        retained[1]
    )

    assert deduped.items() < filtered.items()
    assert len(deduped) == len(set(deduped.values())) < len(set(filtered.values()))
    assert deduped != masked == {doc_id: mask(text) for doc_id, text in deduped.items()}
    assert not any(map(find_spans, masked.values()))

    mixed_rows = stage_dfs[3].collect()
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    expected_words = 1.5 * sum(len(text.split()) for text in masked.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        expected_words, abs=10
    )
    first_pieces = pieces_df.where("piece = 0").collect()
    assert sorted(row.doc_id for row in first_pieces) == sorted(
        row.doc_id for row in mixed_rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [(n, text, [None, "web"][n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    source_df = documents(
        spark, [*rows, *rows, (None, "no id", None), (None, None, None)]
    )
    source_df = source_df.withColumn("n_chars", lit(None).cast("long"))
    source_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (3, 0)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/personal_data").count() == len(rows) + 2
    assert spark.read.parquet(f"{tmp_path}/out/mixing").dtypes == source_df.dtypes
    assert {row.doc_id for row in pieces_df.collect()} == {3, 4, 5, 6, 7, None}
