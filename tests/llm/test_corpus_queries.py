"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import shutil

import pytest
from pyspark.sql import functions as F
from hearthscore.llm import queries
from hearthscore.sources.tables import read_table, table_path
from tests.helpers import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.jaccard_join, queries.JACCARD_JOIN_SQL),
        (queries.embedding_dedup, queries.EMBEDDING_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=[
        "jaccard_join",
        "embedding_dedup",
        "substring_dedup",
        "line_dedup",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_same_rows(
        query(spark, medium_dir), connect_duckdb(medium_dir).execute(sql).fetchall()
    )


def test_transcripts_and_loss_spans_match_reference_sql(spark, medium_dir):
    transcripts_df = queries.chat_transcripts(spark, medium_dir)
    rows = connect_duckdb(medium_dir).execute(queries.CHAT_TRANSCRIPTS_SQL).fetchall()
    assert_same_rows(
        transcripts_df,
        [(*row, [tuple(s.values()) for s in spans]) for *row, spans in rows],
    )


def test_quality_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    recall_df = labeled_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality))")
    )
    assert min(recall for _, recall in recall_df.collect()) > 0.7
    assert labeled_df.agg(F.expr("avg(int(predicted = quality))")).first()[0] > 0.92


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scores_df = queries.language_model_scores(spark, medium_dir).filter("held_out")
    assert scores_df.agg(F.expr("sum(score - base_score)")).first()[0] > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.quality_scores,
        queries.jaccard_join,
        queries.language_model_scores,
        queries.source_mix,
        queries.benchmark_leaks,
        queries.substring_dedup,
    ],
)
def test_preserves_row_count_when_all_texts_are_null_or_blank(
    spark, small_dir, tmp_path, query
):
    docs = read_table(spark, small_dir, "documents")
    blank_columns = {
        "text": F.expr("if(doc_id % 2 = 0, NULL, ' ')"),
        "source": F.expr("string(NULL)"),
    }
    docs.withColumns(blank_columns).write.parquet(table_path(tmp_path, "documents"))
    for name in ("labels", "benchmark"):
        shutil.copy(table_path(small_dir, name), tmp_path)
    assert len(query(spark, str(tmp_path)).collect()) == docs.count()
