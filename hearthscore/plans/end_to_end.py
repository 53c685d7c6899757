"""End-to-end pipeline: ETL, training and scoring, with stages sharing data only through files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.operators.candidates import CANDIDATES, Candidate
from hearthscore.operators.requests import NO_MODEL, filter_by_routes
from hearthscore.plans.etl import run_etl
from hearthscore.plans.scoring import run_scoring
from hearthscore.plans.training import read_leaderboard, run_training
from hearthscore.runtime import create_summary_df
from hearthscore.sources.master_csv import list_master_folders
from hearthscore.studies import STUDIES, Study

STAGES = ("etl", "training", "scoring")


def run_all(
    requests_df: DataFrame,
    raw_dir: str,
    work_dir: str,
    start_at: str = STAGES[0],
    studies: Sequence[Study] = STUDIES,
    candidates: Sequence[Candidate] = CANDIDATES,
    module_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the pipeline from raw files to scored requests and return one summary row per study.

    The stages write ``masters``, then ``models`` and ``reports``, then ``answers`` in ``work_dir``.
    Use ``start_at`` to resume an interrupted run from the previous stage's output.
    """
    spark = requests_df.sparkSession
    master_dir, model_dir, report_dir, response_dir = (
        f"{work_dir}/{name}" for name in ("masters", "models", "reports", "answers")
    )
    stages = STAGES[STAGES.index(start_at) :]
    if "etl" in stages:
        run_etl(spark, raw_dir, master_dir, studies, module_of=module_of)
    n_years = {
        study: len(list_master_folders(spark, master_dir, study)) for study in studies
    }
    if "training" in stages:
        run_training(
            spark,
            master_dir,
            model_dir,
            report_dir,
            [s for s in studies if n_years[s]],
            candidates,
        )
    scored_df = run_scoring(
        filter_by_routes(requests_df, studies), model_dir, response_dir, studies
    )

    etl_summary_df = create_summary_df(
        spark,
        [(study.name, study.route, count) for study, count in n_years.items()],
        "study string, route string, year_count int",
    )
    training_summary_df = (
        read_leaderboard(spark, report_dir)
        .groupBy("study")
        .agg(
            F.expr("max(total_rows) AS master_rows"),
            F.expr("max(total_positives) AS master_positives"),
            F.expr("max(if(winner, candidate, NULL)) AS winner"),
            F.expr("max(if(winner, auc, NULL)) AS auc"),
        )
    )
    scoring_summary_df = scored_df.groupBy("route").agg(
        F.expr("count(*) AS requests"),
        F.expr(f"count_if(error <> '{NO_MODEL}') AS rejected"),
        F.expr("count_if(predicted = 1) AS alerts"),
    )
    return (
        etl_summary_df.join(training_summary_df, "study", "left")
        .join(scoring_summary_df, "route", "left")
        .fillna(
            0, ["master_rows", "master_positives", "requests", "rejected", "alerts"]
        )
        .withColumn("alerts", F.expr("if(winner IS NULL, NULL, alerts)"))
        .drop("route")
    )
