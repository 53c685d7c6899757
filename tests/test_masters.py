"""Tests for building and exporting master tables."""

import pytest

from hearthscore.errors import AmbiguousColumnError, MissingInputError
from hearthscore.operators.columns import prepare_numeric
from hearthscore.operators.masters import build_master
from hearthscore.plans.etl import export_master
from hearthscore.queries.inputs import build_study_master
from hearthscore.runtime import create_summary_df
from hearthscore.sources.tables import read_table
from hearthscore.studies import PREGNANCY, VIOLENCE
from tests.helpers import (
    assert_same_rows,
    max_partition_fraction,
    measured,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def modules(spark):
    birth_rows = [("01  2", 1, " ", 21), ("012", 2, "3", None), (None, None, "9", 11)]
    return {
        "births": create_summary_df(
            spark, birth_rows, "` caseid ` string, midx int, M14 string, m15 int"
        ),
        "birth_extra": create_summary_df(
            spark, [("01\t2", 2)] * 2, "caseid string, idx94 int"
        ),
        "respondents": create_summary_df(
            spark, [(" 01 2", 4), (None, 5)], "caseid string, v190 int"
        ),
        "violence": create_summary_df(
            spark, [("01 2", 1), ("7", 1)], "caseid string, d113 int"
        ),
    }


@pytest.mark.parametrize("index_name", ["idx94", "Midx"])
def test_duplicate_keys_fan_out_and_label_is_computed_before_null_fill(
    modules, index_name
):
    modules["birth_extra"] = modules["birth_extra"].toDF("caseid", index_name)
    master_df = build_master(PREGNANCY, modules)
    assert master_df.columns == [
        "CASEID",
        "MIDX",
        "TARGET_RIESGO",
        "M14",
        "M15",
        "V190",
    ]
    assert collect_sorted_rows(master_df) == [
        (None, 0, 1, "9", 11, 0),
        ("012", 1, 0, " ", 21, 4),
        ("012", 2, 1, "3", 0, 4),
        ("012", 2, 1, "3", 0, 4),
    ]


def test_label_is_zero_without_prefix_rule_columns(modules):
    assert collect_sorted_rows(build_master(VIOLENCE, modules)) == [("012", 0, 1, 4)]


def test_prefix_rule_counts_columns_from_either_join_side(modules):
    modules["respondents"] = modules["respondents"].selectExpr("*", "'2' AS d105z")
    assert collect_sorted_rows(build_master(VIOLENCE, modules)) == [("012", 1, 1, 4)]


def test_selected_column_in_two_modules_raises_ambiguous_column_error(modules):
    overlapping_modules = {
        name: df.selectExpr("*", "1 AS id1") for name, df in modules.items()
    }
    assert build_master(PREGNANCY, overlapping_modules).count() == 4
    overlapping_modules["birth_extra"] = overlapping_modules["birth_extra"].selectExpr(
        "*", "1 AS v190"
    )
    with pytest.raises(
        AmbiguousColumnError, match="V190.*birth_extra and in respondents"
    ):
        build_master(PREGNANCY, overlapping_modules)


@pytest.mark.parametrize("column", ["M14", "MIDX"])
def test_missing_join_key_or_label_input_raises_with_column_name(modules, column):
    with pytest.raises(MissingInputError, match=column):
        build_master(PREGNANCY, {**modules, "births": modules["births"].drop(column)})


def test_prepare_numeric_casts_unlisted_features_and_is_idempotent(modules):
    master_df = build_master(PREGNANCY, modules).selectExpr("*", "' 7 ' AS UNLISTED")
    prepared_df = prepare_numeric(master_df, PREGNANCY)
    assert collect_sorted_rows(prepared_df)[1] == ("012", 1, 0.0, 0.0, 21.0, 4.0, 7.0)
    assert_same_rows(prepare_numeric(prepared_df, PREGNANCY), prepared_df)


def test_remarks_column_is_pruned_and_prefix_rule_columns_are_not_shuffled(
    spark, small_dir, shuffled_joins
):
    assert "obs#" not in physical_plan(build_study_master(spark, small_dir, PREGNANCY))
    post_shuffle_plan = physical_plan(
        build_study_master(spark, small_dir, VIOLENCE)
    ).split("Exchange")[0]
    assert "d105" not in post_shuffle_plan.lower()


def test_label_filter_does_not_duplicate_rule_expressions(spark, small_dir):
    master_df = build_study_master(spark, small_dir, VIOLENCE)
    filtered_df = master_df.filter(f"{VIOLENCE.label} = 1")
    assert physical_plan(filtered_df).count("RLIKE") == physical_plan(master_df).count(
        "RLIKE"
    )


@pytest.mark.parametrize("crowded", PREGNANCY.modules)
def test_hot_key_in_any_module_is_distributed_across_partitions_in_both_joins(
    spark, shuffled_joins, crowded
):
    def make_module(name, *columns):
        key_expr = (
            "if(id % 3 = 0, '0 ', string(id))" if name == crowded else "string(id)"
        )
        return name, spark.range(60_000, numPartitions=16).selectExpr(
            f"{key_expr} AS caseid", *columns
        )

    births = make_module("births", "1 AS midx", "5 AS m14", "21 AS m15")
    modules = dict(
        [births, make_module("birth_extra", "1 AS idx94"), make_module("respondents")]
    )
    master_df = build_master(PREGNANCY, modules)
    assert master_df.count() == (60_000 if crowded == "births" else 79_999)
    assert max_partition_fraction(master_df) < 0.22


def test_hot_key_detection_scans_base_module_once_for_all_joins(
    spark, small_dir, shuffled_joins
):
    modules = {name: read_table(spark, small_dir, name) for name in PREGNANCY.modules}
    row_counts = {name: df.count() for name, df in modules.items()}
    with measured(spark) as metrics:
        build_master(PREGNANCY, modules)
    assert metrics.read < sum(row_counts.values()) + row_counts[PREGNANCY.base] / 2


def test_export_overwrites_output_directory_and_logs_row_count(
    modules, tmp_path, caplog
):
    caplog.set_level("INFO", "hearthscore")
    for study in (PREGNANCY, VIOLENCE):
        export_master(study, modules, str(tmp_path), single_file=True)
    csv_contents = [part.read_text() for part in tmp_path.glob("*.csv")]
    assert csv_contents == ["CASEID,TARGET_VIOLENCIA,D113,V190\n012,0,1,4\n"]
    assert "Wrote 4 rows of RIESGO_EMBARAZO" in caplog.text
