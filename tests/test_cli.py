"""Tests for the CLI commands, run in typical workflow order."""

import json
from pathlib import Path

import pytest

from hearthscore import cli
from hearthscore.queries.catalog import all_queries
from hearthscore.queries.inputs import restore_raw_files
from hearthscore.sources.tables import table_path
from tests.helpers import FAST_CANDIDATES, assert_same_rows, write_files

# Raw files for a single survey, with the published file names and synthetic responses.
FLAT_FILES = {
    "REC41.csv": "caseid;midx;m14;m15\n01 1;1;2;21\n02 1; ;8;21\n",
    "REC94.csv": "CASEID;IDX94\n011;01\n",
    "RE516171.csv": "CASEID;V501\n011;3\n",
    "REC84DV_2024.csv": "CASEID;D105A\n 01 1;2\n",
}


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(
        cli,
        "KNOWN_CANDIDATES",
        {candidate.name: candidate for candidate in FAST_CANDIDATES},
    )

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([*args, *flags]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_resumed_run_matches_individual_commands(spark, run, small_dir, tmp_path):
    raw_dir = restore_raw_files(spark, small_dir)
    requests_path = table_path(small_dir, "score_requests")
    masters_dir = tmp_path / "masters"
    models_dir = tmp_path / "models"
    etl_summary = run("etl", raw=raw_dir, masters=masters_dir)
    leaderboard = run(
        "train", masters=masters_dir, models=models_dir, reports=tmp_path / "reports"
    )
    (score_summary,) = run(
        "score", requests=requests_path, models=models_dir, answers=tmp_path / "scored"
    )
    resumed_summary = run(
        "run-all",
        raw="unread",
        requests=requests_path,
        work=tmp_path,
        start_at="scoring",
    )

    best_candidates = {
        row["study"]: row["candidate"] for row in leaderboard if row["winner"]
    }
    assert {row["study"]: row["winner"] for row in resumed_summary} == best_candidates
    written_row_count = sum(row.get("row_count", 0) for row in etl_summary)
    assert sum(row["master_rows"] for row in resumed_summary) == written_row_count
    assert sum(row["alerts"] for row in resumed_summary) == score_summary["alerts"] > 0

    body = json.dumps({"M14": 1, "V501": 1, "V714": 0, "V701": 2, "M13": 3})
    valid_response, error_response = run(
        "ask", body, "{", models=models_dir, route="embarazo"
    )
    assert valid_response.keys() == {"riesgo", "probabilidad", "alerta"}
    assert error_response == {"error": "body"}


def test_flat_directory_is_read_as_one_survey_with_integer_indexes(run, tmp_path):
    raw_dir = tmp_path / "raw"
    masters_dir = tmp_path / "masters"
    write_files(raw_dir, FLAT_FILES)
    etl_summary = run("etl", "--single-file", raw=raw_dir, masters=masters_dir)
    assert [row["row_count"] for row in etl_summary] == [2, 1]
    (births_path,) = masters_dir.glob("RIESGO_EMBARAZO/*.csv")
    assert sorted(births_path.read_text().split()[1:]) == [
        "011,1,1,3,2,21",
        "021,0,0,0,8,21",
    ]
    leaderboard = run(
        "train",
        masters=masters_dir,
        models=tmp_path / "models",
        reports=tmp_path / "reports",
    )
    assert [row["total_rows"] for row in leaderboard] == [2, 2, 1, 1]


@pytest.mark.parametrize(
    "subfolder, files, message",
    [("", 0, "no raw files"), ("", 3, "lacks module violence"), ("2024", 3, "No year")],
)
def test_missing_input_fails_and_writes_nothing(
    spark, capsys, tmp_path, subfolder, files, message
):
    write_files(tmp_path / "raw" / subfolder, dict(list(FLAT_FILES.items())[:files]))
    assert (
        cli.main(["etl", f"--raw={tmp_path}/raw", f"--masters={tmp_path}/masters"]) == 1
    )
    assert message in capsys.readouterr().err and not (tmp_path / "masters").exists()


def test_recalibrate_and_explain_write_output_tables(
    spark, run, odd_dir, model_dir, tmp_path
):
    predictions_path, requests_path = (
        table_path(odd_dir, name) for name in ("holdout_scores", "score_requests")
    )
    summary = run(
        "recalibrate", predictions=predictions_path, mapping=tmp_path / "mapping"
    )
    mapping_df = spark.read.parquet(f"{tmp_path}/mapping")
    assert sum(row["levels"] for row in summary) == mapping_df.count()
    write_files(tmp_path / "raw", FLAT_FILES)
    masters_dir = tmp_path / "masters"
    output_dir = f"{tmp_path}/effects"
    run("etl", raw=tmp_path / "raw", masters=masters_dir)
    run(
        "explain",
        requests=requests_path,
        masters=masters_dir,
        models=model_dir,
        output=output_dir,
    )
    assert spark.read.parquet(output_dir).filter("m14_effect != 0").count() > 0


def test_query_result_is_printed_or_written_to_parquet(spark, run, odd_dir, tmp_path):
    printed_rows = run("query", f"--data={odd_dir}", "confusion_matrix")
    assert not run(
        "query", f"--data={odd_dir}", f"--output={tmp_path}/matrix", "confusion_matrix"
    )
    written_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert_same_rows(written_df, [row.values() for row in printed_rows])


def test_query_fails_when_result_exceeds_print_limit(
    spark, odd_dir, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "MAX_PRINTED_ROWS", 3)
    assert cli.main(["query", f"--data={odd_dir}", "confusion_matrix"]) == 1
    assert "--output" in capsys.readouterr().err


def test_documentation_lists_every_query():
    page = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in page] == []


def test_batch_and_streaming_scoring_match_for_json_lines(
    spark, run, model_dir, tmp_path
):
    body = {"V501": 1, "V701": "2", "V714": True, "V743A": 4, "D113": 1}
    bodies = enumerate([body, json.dumps(body), {}])
    lines = [
        json.dumps({"request_id": n, "route": "violencia", "body": b})
        for n, b in bodies
    ]
    (tmp_path / "requests.json").write_text("\n".join(lines))
    inputs = {
        "requests": tmp_path / "requests.json",
        "format": "json",
        "models": model_dir,
    }
    (summary,) = run("score", **inputs, answers=tmp_path / "batch")
    assert (summary["requests"], summary["errors"]) == (3, 1)
    run(
        "score-stream",
        **inputs,
        answers=tmp_path / "stream",
        checkpoint=tmp_path / "progress",
    )
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("batch", "stream"))
    )


def test_evaluate_summarises_every_model_in_catalog(run, odd_dir, tmp_path):
    catalog_path, predictions_path = (
        table_path(odd_dir, name) for name in ("past_models", "holdout_scores")
    )
    summary = run(
        "evaluate", catalog=catalog_path, predictions=predictions_path, reports=tmp_path
    )
    assert sorted(row["model_id"] for row in summary) == list(range(1, 8))


def test_retrain_keeps_saved_model_when_year_has_no_files(run, model_dir, tmp_path):
    (tmp_path / "2024").mkdir()
    summary = run("retrain", raw=tmp_path, models=model_dir, route="violencia")
    assert summary == [{"survey_year": 2024, "carried_year": 1, "active_year": 1}]


def test_status_distinguishes_broken_and_missing_models(run, tmp_path):
    (tmp_path / "RIESGO_EMBARAZO").mkdir()
    assert [row["status"] for row in run("status", models=tmp_path)] == [
        "broken",
        "missing",
    ]


def test_missing_model_is_reported_without_stack_trace(spark, capsys, tmp_path):
    assert cli.main(["ask", "{}", f"--models={tmp_path}", "--route=violencia"]) == 1
    assert "is missing" in capsys.readouterr().err
