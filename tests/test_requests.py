"""Test request validation and scoring. All bodies, including malformed ones, are synthetic."""

import json
import random
import re
import shutil

import pytest
from pyspark.ml.linalg import Vectors

from hearthscore.errors import ModelUnavailableError
from hearthscore.operators.monitoring import hourly_counts, top_alerts
from hearthscore.operators.requests import validate_requests
from hearthscore.plans.scoring import score_all, score_study
from hearthscore.runtime import create_summary_df
from hearthscore.sources.model_store import load_models
from hearthscore.sources.tables import read_table
from hearthscore.studies import PREGNANCY, STUDIES, VIOLENCE
from tests.helpers import decimal_or_none, physical_plan, collect_sorted_rows

OTHER_FIELDS_JSON = '"V501": 1, "V714": 0, "V701": 2, "M13": 3'
VALID_NUMBERS = {
    "4": 4.0,
    "-0.5e1": -5.0,
    "true": 1.0,
    "false": 0.0,
    '" 4\\n"': 4.0,
    '"\\u0034"': 4.0,
    "1e-999": 0.0,
    "123456789012345678901234567890": 1.2345678901234568e29,
    'null, "M14": 2': 2.0,
    '"x", "M14": true': 1.0,
    '1, "note": {"M14": 9, "M14": 8}': 1.0,
    '1, "_seal": "x", "damage": 1, "items": 2': 1.0,
    '2, "_damage": 1': 2.0,
    '[], "M14": 3': 3.0,
    'false, "note": "p\\u00false \\true"': 0.0,
}
INVALID_NUMBERS = ["null", '"true"', '"tru\\u0065"', '"NaN"', '"1d"', "1e999", "[1]"]
INVALID_NUMBERS += ['{"a": 1, "a": 2}', '""', '2, "M14": null', 'true, "M14": "true"']
INVALID_JSON_VALUES = [
    "NaN",
    "Infinity",
    "01",
    "+1",
    "1.",
    "'1'",
    '"a\tb"',
    '"\\q"',
    "[1,]",
    "1 /**/",
    "True",
]


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return read_table(spark, odd_dir, "score_requests")


def validate(spark, bodies):
    requests_df = create_summary_df(
        spark, list(enumerate(bodies)), "request_id int, body string"
    )
    validated_df = validate_requests(requests_df.selectExpr("*", "'embarazo' AS route"))
    return [(row.error, row.M14) for row in sorted(validated_df.collect())]


def make_bodies_with_visits(values):
    return [f'{{"M14": {value}, {OTHER_FIELDS_JSON}}}' for value in values]


def test_accepts_supported_numeric_formats(spark):
    assert validate(spark, make_bodies_with_visits(VALID_NUMBERS)) == [
        (None, value) for value in VALID_NUMBERS.values()
    ]


def test_reports_invalid_and_missing_fields(spark):
    assert validate(spark, make_bodies_with_visits(INVALID_NUMBERS)) == [
        ("M14", None)
    ] * len(INVALID_NUMBERS)
    assert validate(spark, ['{"m14": 1, "V714": 1}']) == [("M14,V501,V701,M13", None)]


def test_body_must_be_single_valid_json_object(spark):
    (valid_body,) = make_bodies_with_visits(["1"])
    suffixes = [
        " x",
        valid_body,
        f",{valid_body}",
        "]",
        "}",
        ",",
        ',{"_seal": 1}]}',
        "\0",
        "\x0b",
    ]
    bodies = [
        *make_bodies_with_visits(INVALID_JSON_VALUES),
        *(valid_body + suffix for suffix in suffixes),
        f"[{valid_body}]",
        valid_body[:-1],
    ]
    bodies += [valid_body[:-1] + ",}", "\ufeff" + valid_body, None, "", "null"]
    assert validate(spark, bodies) == [("body", None)] * len(bodies)
    assert validate(spark, [f" \r\n\t{valid_body}\n"]) == [(None, 1.0)]


def test_fuzzed_body_parsing_matches_python_json(spark):
    def reference_validate(body):
        try:
            payload = json.loads(body, parse_constant=int, parse_int=float)
        except ValueError:
            return "body", None
        values = {name: payload.get(name) for name in PREGNANCY.request_fields}
        texts = {
            name: str(int(v) if isinstance(v, bool) else v)
            for name, v in values.items()
        }
        invalid_fields = ",".join(
            name for name, text in texts.items() if decimal_or_none(text) is None
        )
        return (
            (invalid_fields, None)
            if invalid_fields
            else (None, decimal_or_none(texts["M14"]))
        )

    rng, bodies = random.Random(5), []
    for body in rng.choices(
        make_bodies_with_visits([*VALID_NUMBERS, *INVALID_NUMBERS]), k=20_000
    ):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(body))
            char = rng.choice([*'{}[]",: \\0.e-', ""])
            body = body[:position] + char + body[position + rng.randint(0, 1) :]
        bodies.append(body)
    assert dict(zip(bodies, validate(spark, bodies))) == {
        body: reference_validate(body) for body in bodies
    }


def test_filtering_on_error_does_not_reparse_body(requests):
    plan = physical_plan(validate_requests(requests).filter("error IS NULL"))
    assert plan.count("from_json(StructField(items") == 1
    assert plan.count("from_json(StructField(M14,DoubleType") == 1
    assert "from_json(StructField(_damage" not in plan


def test_batch_scoring_matches_per_request_predictions(spark, requests, model_dir):
    responses_df = score_all(requests, model_dir)
    assert "Exchange" not in physical_plan(responses_df)
    models = {
        s.route: (s, saved)
        for s, saved in load_models(spark, model_dir, STUDIES).items()
    }
    expected = []
    for row in validate_requests(requests).collect():
        response = (None, None, None, row.error)
        if row.error is None:
            study, saved = models[row.route]
            features = [
                row[n] if n in study.request_fields else 0 for n in study.features
            ]
            score = float(
                saved.model.stages[-1].predictProbability(Vectors.dense(features))[1]
            )
            response = (
                int(score > 0.5),
                round(score, 4),
                "SI" if score > 0.5 else "NO",
                None,
            )
        expected.append((row.request_id, *response))
    columns = ("request_id", "predicted", "probabilidad", "alerta", "error")
    assert collect_sorted_rows(responses_df.select(*columns)) == collect_sorted_rows(
        expected
    )
    assert {row[3] for row in expected} == {"SI", "NO", None}


def test_scoring_codegen_stays_under_jit_method_size_limit(
    requests, model_dir, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    score_all(requests, model_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize("status", ["missing", "broken"])
def test_unavailable_model_disables_only_its_study(
    spark, requests, model_dir, tmp_path, status
):
    shutil.copytree(f"{model_dir}/{PREGNANCY.name}", tmp_path / PREGNANCY.name)
    if status == "broken":
        ignore_parquet = shutil.ignore_patterns("*.parquet")
        shutil.copytree(
            f"{model_dir}/{VIOLENCE.name}",
            tmp_path / VIOLENCE.name,
            ignore=ignore_parquet,
        )
    models = load_models(spark, str(tmp_path), STUDIES)
    assert [saved.status for saved in models.values()] == ["loaded", status]

    columns = ("request_id", "route", "probabilidad", "error")
    expected = [
        (
            (*row[:2], None, "model")
            if row.route == VIOLENCE.route and row.error is None
            else row
        )
        for row in score_all(requests, model_dir).select(*columns).collect()
    ]
    assert collect_sorted_rows(
        score_all(requests, str(tmp_path)).select(*columns)
    ) == collect_sorted_rows(expected)
    with pytest.raises(ModelUnavailableError, match=f"{VIOLENCE.name} is {status}"):
        score_study(requests, str(tmp_path), VIOLENCE)


def test_top_alerts_matches_full_sort_per_caller(spark):
    responses_df = spark.range(3000).selectExpr(
        "id AS request_id",
        "if(id % 3 = 0, -1, id % 400) AS caller_id",
        "if(id % 8 = 0, 'body', NULL) AS error",
        "pmod(hash(id), 20) / 20 AS probabilidad",
        "'NO' AS alerta",
    )
    valid_rows = responses_df.filter("error IS NULL").collect()
    expected = []
    for caller in {row.caller_id for row in valid_rows}:
        ranked = sorted(
            (-r.probabilidad, r.request_id) for r in valid_rows if r.caller_id == caller
        )
        for rank, (negated_score, request_id) in enumerate(ranked[:10], start=1):
            expected.append(
                (caller, rank, request_id, -negated_score, "NO", len(ranked))
            )
    assert collect_sorted_rows(top_alerts(responses_df)) == collect_sorted_rows(
        expected
    )


def test_hourly_counts_preserve_requests_in_dst_gap(requests, configure):
    expected = collect_sorted_rows(hourly_counts(validate_requests(requests)))
    for time_zone in ("America/Los_Angeles", "Asia/Kolkata"):
        configure("spark.sql.session.timeZone", time_zone)
        assert (
            collect_sorted_rows(hourly_counts(validate_requests(requests))) == expected
        )
