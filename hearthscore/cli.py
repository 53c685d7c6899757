"""Label household health data, train risk models and score requests."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthscore.errors import HearthscoreError, MissingInputError
from hearthscore.operators.candidates import CANDIDATES, LOGISTIC_REGRESSION, Candidate
from hearthscore.plans.end_to_end import STAGES, run_all
from hearthscore.plans.etl import WRITTEN, run_etl
from hearthscore.plans.evaluation import recalibrate, run_evaluation
from hearthscore.plans.explanations import explain_requests
from hearthscore.plans.retraining import retrain_by_year
from hearthscore.plans.scoring import (
    REQUEST_SCHEMA,
    describe_models,
    run_scoring,
    score_study,
)
from hearthscore.plans.training import run_training
from hearthscore.queries.catalog import all_queries, get_query_summary
from hearthscore.runtime import SESSION_SETTINGS, stage, create_summary_df
from hearthscore.sources.master_csv import read_study_master
from hearthscore.sources.raw_folder import find_raw_files
from hearthscore.streaming.scoring import start_scoring
from hearthscore.studies import STUDIES

MAX_PRINTED_ROWS = 10_000
STUDY_OF_ROUTE = {study.route: study for study in STUDIES}
KNOWN_CANDIDATES = {
    candidate.name: candidate for candidate in (*CANDIDATES, LOGISTIC_REGRESSION)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its summary as JSON lines and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthscore").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"hearthscore {args.command}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    try:
        summary_df = args.run(spark, args)
    except HearthscoreError as error:
        print(error, file=sys.stderr)
        return 1
    if summary_df is not None:
        for (line,) in summary_df.selectExpr("to_json(struct(*))").toLocalIterator():
            print(line)
    return 0


def _run_etl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build both labelled master tables from the raw files of one or more survey years."""
    paths = (_resolve_raw_dir(spark, args), args.masters)
    summary_df = run_etl(
        spark, *paths, STUDIES, args.single_file, _get_module_by_file(args), args.schema
    )
    if summary_df.filter(summary_df.status == WRITTEN).isEmpty():
        raise MissingInputError(
            f"No year in {args.raw} has all the input that the studies need"
        )
    return summary_df


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare classifiers on both master tables and save the best model for each."""
    paths = (args.masters, args.models, args.reports)
    return run_training(spark, *paths, STUDIES, _get_candidates(args), args.version)


def _run_retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain one study year by year, evaluating the saved model on each new year first."""
    raw_dir = _resolve_raw_dir(spark, args)
    study = STUDY_OF_ROUTE[args.route]
    return retrain_by_year(
        spark,
        raw_dir,
        args.models,
        study,
        _get_candidates(args),
        _get_module_by_file(args),
    )


def _run_evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write confusion matrices, classification reports and ROC curves for stored predictions."""
    catalog_df, predictions_df = map(
        spark.read.parquet, (args.catalog, args.predictions)
    )
    return run_evaluation(catalog_df, predictions_df, args.reports)


def _run_recalibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each model's calibration mapping from scores to observed rates."""
    recalibrate(spark.read.parquet(args.predictions), args.mapping)
    return (
        spark.read.parquet(args.mapping)
        .groupBy("model_id")
        .count()
        .toDF("model_id", "levels")
    )


def _run_explain(spark: SparkSession, args: Namespace) -> None:
    """Write a new table of feature contributions to each valid request's probability."""
    master_dfs = {
        study: read_study_master(spark, args.masters, study) for study in STUDIES
    }
    explain_requests(
        _read_requests(spark, args), master_dfs, args.models
    ).write.parquet(args.output)


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table of requests."""
    responses_df = run_scoring(_read_requests(spark, args), args.models, args.answers)
    return responses_df.selectExpr(
        "count(*) AS requests",
        "count(error) AS errors",
        "count_if(predicted = 1) AS alerts",
    )


def _run_score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score request files as they arrive."""
    paths = (args.requests, args.models, args.answers, args.checkpoint)
    start_scoring(
        spark,
        *paths,
        every=args.every,
        max_files=args.max_files,
        file_format=args.format,
    ).awaitTermination()


def _run_ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score JSON requests passed on the command line."""
    rows = [(args.route, body) for body in args.body]
    requests_df = create_summary_df(spark, rows, "route string, body string")
    return score_study(requests_df, args.models, STUDY_OF_ROUTE[args.route]).drop(
        "route"
    )


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report whether each study's model is loaded, missing or broken."""
    return describe_models(spark, args.models, STUDIES)


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ETL, training and scoring in order."""
    raw_dir = _resolve_raw_dir(spark, args) if args.start_at == STAGES[0] else args.raw
    requests_df = _read_requests(spark, args)
    paths = (raw_dir, args.work)
    return run_all(
        requests_df,
        *paths,
        args.start_at,
        STUDIES,
        _get_candidates(args),
        _get_module_by_file(args),
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query over a directory of Parquet tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output is not None:
        result_df.write.parquet(args.output)
        return None
    result_df = stage(result_df, "result")
    if (row_count := result_df.count()) > MAX_PRINTED_ROWS:
        raise HearthscoreError(
            f"{row_count} rows are too many to print; name a folder with --output"
        )
    return result_df


def _resolve_raw_dir(spark: SparkSession, args: Namespace) -> str:
    if not find_raw_files(spark, args.raw):
        raise MissingInputError(f"There are no raw files in {args.raw}")
    return args.raw


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.load(args.requests, args.format, REQUEST_SCHEMA)


def _get_candidates(args: Namespace) -> list[Candidate]:
    return [KNOWN_CANDIDATES[name] for name in args.candidates]


def _get_module_by_file(args: Namespace) -> dict[str, str]:
    return {file_name: module for module, file_name in args.module}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hearthscore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    etl_parser = add_command("etl", _run_etl, "raw", "masters")
    train_parser = add_command("train", _run_train, "masters", "models", "reports")
    score_parser = add_command("score", _run_score, "requests", "models", "answers")
    stream_parser = add_command(
        "score-stream", _run_score_stream, "requests", "models", "answers", "checkpoint"
    )
    ask_parser = add_command("ask", _run_ask, "models")
    add_command("status", _status, "models")
    run_all_parser = add_command("run-all", _run_all, "raw", "requests", "work")
    retrain_parser = add_command("retrain", _run_retrain, "raw", "models")
    add_command("evaluate", _run_evaluate, "catalog", "predictions", "reports")
    add_command("recalibrate", _run_recalibrate, "predictions", "mapping")
    explain_parser = add_command(
        "explain", _run_explain, "requests", "masters", "models", "output"
    )
    query_parser = add_command("query", _run_query, "data")

    etl_parser.add_argument(
        "--single-file", action="store_true", help="write one CSV file per master"
    )
    etl_parser.add_argument(
        "--schema", help="column types, as in 'MIDX int, M15 int'; skips inference"
    )
    train_parser.add_argument(
        "--version", type=int, help="a number to record with the saved models"
    )
    stream_parser.add_argument(
        "--every", help="keep polling, as in '1 minute'; else stop when caught up"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    ask_parser.add_argument(
        "body", nargs="+", help="a JSON object with the study's five fields"
    )
    run_all_parser.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write a new table instead of printing"
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in all_queries().items():
        query_subparsers.add_parser(
            name, help=get_query_summary(query_fn).replace("%", "%%")
        )
    for subparser in (etl_parser, retrain_parser, run_all_parser):
        subparser.add_argument(
            "--module",
            nargs=2,
            action="append",
            default=[],
            metavar=("MODULE", "FILE"),
            help="the name of a module's file, if it is not named after the module",
        )
    for subparser in (score_parser, stream_parser, run_all_parser, explain_parser):
        subparser.add_argument(
            "--format", choices=["parquet", "json"], default="parquet"
        )
    for subparser in (ask_parser, retrain_parser):
        subparser.add_argument("--route", required=True, choices=STUDY_OF_ROUTE)
    for subparser in (train_parser, retrain_parser, run_all_parser):
        default_names = [candidate.name for candidate in CANDIDATES]
        subparser.add_argument(
            "--candidates", nargs="+", choices=KNOWN_CANDIDATES, default=default_names
        )
    return parser
