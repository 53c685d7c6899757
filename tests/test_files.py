"""Tests for raw file ingestion, the ETL job and master CSV I/O. All file contents are synthetic."""

import pytest

from hearthscore.errors import AmbiguousColumnError, UnreadableInputError
from hearthscore.functions.text import WHITE_SPACE
from hearthscore.operators.masters import build_master
from hearthscore.plans.etl import run_etl
from hearthscore.plans.intake import (
    load_module_across_years,
    profile_raw_files,
    quarantine_bad_lines,
)
from hearthscore.runtime import create_summary_df
from hearthscore.sources.delimited import (
    profile_columns,
    read_cells,
    read_delimited,
    compute_cell_stats,
)
from hearthscore.sources.line_archive import restore_files
from hearthscore.sources.master_csv import read_master, read_study_master, write_master
from hearthscore.studies import PREGNANCY, VIOLENCE
from tests.helpers import measured, physical_plan, collect_sorted_rows, write_files

CATALOG_SCHEMA = (
    "file_id bigint, survey_year int, module_name string, header_line string"
)
LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"
YEAR_FILES = {
    "births.csv": "caseid;midx;m14;m15\n01 1;1;2;21\n02 1;1; ;21\n;;8;96\n",
    "birth_extra.csv": "CASEID;IDX94\n011;1\n011;01\n011; \n",
    "respondents.csv": "CASEID;V501\n011;3\n",
    "violence.csv": "CASEID;D105A\n 01 1;2\n03 1;1\n",
}


def test_types_are_inferred_from_every_cell(spark, tmp_path):
    text = "\ufeff caseid ;a;b;c;d;e\r\n007;1;1;1;1;\r\n\r\n"
    text += '008;+2;3000000000; 2; ;;surplus\r\n"0;9"\r\n'
    write_files(tmp_path, {"module.csv": text})
    module_df = read_delimited(spark, str(tmp_path / "module.csv"))
    assert module_df.schema.simpleString() == (
        "struct<CASEID:string,A:int,B:bigint,C:double,D:string,E:string>"
    )
    assert collect_sorted_rows(module_df) == [
        ("007", 1, 1, 1.0, "1", None),
        ("008", 2, 3_000_000_000, 2.0, " ", None),
        ("0;9", None, None, None, None, None),
    ]


@pytest.mark.parametrize("probe_fraction", [0, 0.5, 1])
def test_profile_from_cell_stats_matches_full_profile_at_any_sample_fraction(
    spark, probe_fraction
):
    rows = [("01", "1", "1", "1", None)] * 3 + [(None, None, None, None, None)]
    rows += [("", "3000000000", "NaN", " ", None), ("0 2", "-2", "2.5", "12", None)]
    edge_cases_df = create_summary_df(
        spark, rows, "CASEID string, A string, MIDX string, B string, C string"
    )
    files = {
        0: edge_cases_df,
        1: edge_cases_df.select("B", "CASEID", "B"),
        5: edge_cases_df.limit(0),
    }
    profile_df = profile_columns(
        spark, files, compute_cell_stats(files, probe_fraction)
    )
    assert collect_sorted_rows(profile_df) == collect_sorted_rows(
        profile_columns(spark, files)
    )


def test_explicit_schema_overrides_inference(spark, tmp_path):
    write_files(tmp_path, YEAR_FILES)
    births_df = read_delimited(
        spark, str(tmp_path / "births.csv"), "m14 int, V012 int, MIDX double"
    )
    assert collect_sorted_rows(births_df) == [
        (None, None, 8, "96"),
        ("01 1", 1, 2, "21"),
        ("02 1", 1, None, "21"),
    ]


def test_duplicate_and_empty_header_names_are_preserved(spark, tmp_path):
    write_files(tmp_path, {"module.csv": "a;A;;b.c\n1;x;2.5;4\n"})
    module_df = read_delimited(spark, str(tmp_path))
    assert module_df.dtypes == [
        ("A", "int"),
        ("A", "string"),
        ("", "double"),
        ("B.C", "int"),
    ]


@pytest.mark.parametrize(
    "name", ["absent.csv", "empty.csv", "binary.csv", "damaged.csv.gz"]
)
def test_unreadable_input_error_includes_file_name(spark, tmp_path, name):
    write_files(
        tmp_path, {"empty.csv": "\n", "binary.csv": "\0\1", "damaged.csv.gz": "no gzip"}
    )
    with pytest.raises(UnreadableInputError, match=name):
        read_cells(spark, str(tmp_path / name))


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_files(tmp_path, {"1.csv": "A;B\n1;2\n", "2.csv": "B;A\n2;1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_cells(spark, str(tmp_path)).collect()


def test_large_archived_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    catalog_df = create_summary_df(
        spark, [(1, 2020, "births", "N"), (2, 2020, "violence", "M")], CATALOG_SCHEMA
    )
    lines_df = create_summary_df(
        spark, [(n, 1, str(n)) for n in range(-50, 50)] + [(70, 9, "x")], LINES_SCHEMA
    )
    restore_files(catalog_df, lines_df, str(tmp_path / "raw"), lines_per_part=30)
    parts = [
        part.read_text().split() for part in tmp_path.glob("raw/*/*/file_id=1/part-*")
    ]
    assert [part[0] for part in parts] == ["N"] * 4
    assert all(part[1:] == sorted(part[1:], key=int) for part in parts)
    assert sorted(int(line) for part in parts for line in part[1:]) == list(
        range(-50, 50)
    )
    assert [part.read_text() for part in tmp_path.glob("raw/*/*/file_id=2/part-*")] == [
        "M\n"
    ]


def test_blank_archived_header_does_not_drop_data_rows(spark, tmp_path):
    catalog_df = create_summary_df(spark, [(1, 2020, "births", " ")], CATALOG_SCHEMA)
    lines_df = create_summary_df(spark, [(1, 1, "7;8"), (2, 1, "9")], LINES_SCHEMA)
    restore_files(catalog_df, lines_df, str(tmp_path / "raw"))
    assert collect_sorted_rows(profile_raw_files(spark, str(tmp_path / "raw"))) == [
        (1, 1, "", "int", 2, 2)
    ]


def test_etl_skips_incomplete_years_and_can_be_rerun(spark, tmp_path):
    renamed_files = {
        name.replace("violence", "DV"): text for name, text in YEAR_FILES.items()
    }
    write_files(tmp_path / "raw/2020", renamed_files)
    write_files(
        tmp_path / "raw/2021", {**YEAR_FILES, "births.csv": "CASEID;MIDX;M14\n"}
    )
    write_files(tmp_path / "raw/2022", {"births.csv": YEAR_FILES["births.csv"]})
    raw_dir = str(tmp_path / "raw")
    masters_dir = str(tmp_path / "masters")
    for single_file in (False, True):
        summary_df = run_etl(
            spark,
            raw_dir,
            masters_dir,
            single_file=single_file,
            module_of={"DV.csv": "violence"},
        )
        rows = collect_sorted_rows(summary_df)
        assert rows[:2] == [
            (
                2020,
                PREGNANCY.name,
                "written",
                "CASEID,MIDX,TARGET_RIESGO,V501,M14,M15",
                4,
                3,
                2,
            ),
            (2020, VIOLENCE.name, "written", "CASEID,TARGET_VIOLENCIA,V501", 1, 1, 1),
        ]
        assert [row[2:] for row in rows[2:]] == [
            ("missing_input", None, None, None, None)
        ] * 4
    assert [f.parent.name for f in tmp_path.glob("masters/*/*/*.csv")] == [
        "survey_year=2020"
    ] * 2


@pytest.mark.parametrize("schema", [None, "MIDX int, M15 int"])
def test_etl_counts_are_unchanged_with_shuffle_joins(
    spark, tmp_path, shuffled_joins, schema
):
    write_files(tmp_path / "raw/2020", YEAR_FILES)
    summary_df = run_etl(
        spark, str(tmp_path / "raw"), str(tmp_path / "masters"), schema=schema
    )
    assert [row[-3:] for row in collect_sorted_rows(summary_df)] == [
        (4, 3, 2),
        (1, 1, 1),
    ]


def test_etl_preserves_null_and_duplicate_keys_when_one_module_is_empty(
    spark, tmp_path, shuffled_joins
):
    write_files(tmp_path / "raw", {**YEAR_FILES, "violence.csv": "CASEID;D105A\n"})
    masters_dir = str(tmp_path / "masters")
    run_etl(spark, str(tmp_path / "raw"), masters_dir)
    assert collect_sorted_rows(read_study_master(spark, masters_dir, PREGNANCY)) == [
        (None, "0", "1", "0", "8", "96"),
        ("011", "1", "1", "3", "2", "21"),
        ("011", "1", "1", "3", "2", "21"),
        ("021", "1", "0", "0", None, "21"),
    ]
    assert read_study_master(spark, masters_dir, VIOLENCE).isEmpty()


def test_etl_detects_hot_keys_during_schema_inference(
    spark, tmp_path, shuffled_joins, monkeypatch
):
    num_rows, detected_keys = 30_000, {}

    def make_module_csv(header: str, values: str, skewed: bool = False) -> str:
        keys = ("0 " if skewed and n % 3 == 0 else n for n in range(num_rows))
        return "\n".join([header, *(f"{key};{values}" for key in keys)])

    def build_master_spy(study, modules, hot_keys):
        detected_keys.update(hot_keys)
        return build_master(study, modules, hot_keys=hot_keys)

    files = {
        "births.csv": make_module_csv("CASEID;MIDX;M14;M15", "1;5;21"),
        "birth_extra.csv": make_module_csv("CASEID;IDX94", "01", skewed=True),
        "respondents.csv": make_module_csv("CASEID;V501", "1"),
        "violence.csv": make_module_csv("CASEID;D105A", "2", skewed=True),
    }
    write_files(tmp_path / "raw", files)
    monkeypatch.setattr("hearthscore.plans.etl.build_master", build_master_spy)
    with measured(spark) as metrics:
        summary_df = run_etl(spark, str(tmp_path / "raw"), str(tmp_path / "masters"))
    assert collect_sorted_rows(summary_df.select("row_count")) == [(30_000,), (39_999,)]
    assert detected_keys["births_extra"].right == [("0", 1)]
    assert (
        detected_keys["births_respondents"].left
        == detected_keys["violence_respondents"].left
        == [("0",)]
    )
    parse_rows = 4 * num_rows
    stats_rows = 4 * num_rows
    join_rows = 5 * num_rows
    output_rows = 69_999
    assert (
        metrics.read < parse_rows + stats_rows + join_rows + output_rows + num_rows / 2
    )


def test_etl_writes_nothing_for_year_with_ambiguous_column(spark, tmp_path):
    write_files(tmp_path / "raw/2020", {**YEAR_FILES, "violence.csv": "CASEID;V501\n"})
    with pytest.raises(AmbiguousColumnError, match="V501"):
        run_etl(spark, str(tmp_path / "raw"), str(tmp_path / "masters"))
    assert not (tmp_path / "masters").exists()


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_trimmed_text(spark, tmp_path, single_file):
    texts = [
        None,
        "",
        " ",
        " 007 ",
        'a,"b"',
        "a\\",
        '\\"',
        "\xa0",
        "NA",
        "#",
        "a\nb",
        "a\r\nb",
    ]
    texts += ["a\rb", "\x01", '"', '""', "TEXT"]
    master_dir = str(tmp_path / "master")
    write_master(spark.range(100), master_dir)
    master_df = create_summary_df(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    write_master(master_df.repartition(3), master_dir, single_file)
    expected = {
        str(n): (text or "").strip(WHITE_SPACE) or None for n, text in enumerate(texts)
    }
    assert sorted(
        (row.N, row.TEXT) for row in read_master(spark, master_dir).collect()
    ) == sorted(expected.items())
    headers = [part.read_text().split()[0] for part in tmp_path.glob("master/*.csv")]
    assert headers == ["TEXT,N"] * (1 if single_file else 3)


def test_yearly_masters_are_unioned_by_name_in_study_column_order(spark, tmp_path):
    study_dir = tmp_path / VIOLENCE.name
    write_files(
        study_dir / "survey_year=2020",
        {"a.csv": "CASEID,TARGET_VIOLENCIA,V190\n1,0,5\n"},
    )
    write_files(
        study_dir / "survey_year=2021",
        {"a.csv": "CASEID,TARGET_VIOLENCIA,V501\n2,1,3\n"},
    )
    union_df = read_study_master(spark, str(tmp_path), VIOLENCE)
    assert union_df.columns == ["CASEID", "TARGET_VIOLENCIA", "V501", "V190"]
    assert collect_sorted_rows(union_df) == [
        ("1", "0", None, "5"),
        ("2", "1", "3", None),
    ]
    write_files(study_dir / "survey_year=2022/_temporary", {})
    with pytest.raises(UnreadableInputError, match="2022"):
        read_study_master(spark, str(tmp_path), VIOLENCE)


def test_reload_overwrites_only_requested_year(spark, tmp_path):
    paths = (str(tmp_path / "raw"), str(tmp_path / "pool"))
    write_files(tmp_path / "raw/2020", {"births.csv": "M14;CASEID\n4;0 1\n"})
    write_files(tmp_path / "raw/2021", {"births.csv": "caseid\n02\n"})
    all_years_df = load_module_across_years(spark, *paths, "births", ["M14"])
    assert collect_sorted_rows(all_years_df) == [(2020, "01", 4.0), (2021, "02", None)]
    for year in (2020, 2021):
        write_files(tmp_path / f"raw/{year}", {"births.csv": "CASEID\n"})
    all_years_df = load_module_across_years(
        spark, *paths, "births", ["M14"], years=[2021]
    )
    assert collect_sorted_rows(all_years_df) == [(2020, "01", 4.0)]


def test_bad_lines_are_quarantined_untruncated_and_counted(spark, tmp_path):
    catalog_df = create_summary_df(
        spark, [(1, 2020, "births", "a; CaseId"), (2, 2020, "x", "a")], CATALOG_SCHEMA
    )
    texts = ['"x;y";1', '1;";"', " ", "1", '1;" "', "1;2;" + "x" * 40_000]
    lines_df = create_summary_df(
        spark, [(n, 1, text) for n, text in enumerate(texts)], LINES_SCHEMA
    )
    quarantine_bad_lines(catalog_df, lines_df, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_text", "reason"
    )
    assert dict(quarantine_df.collect()) == dict(
        zip(texts[3:], ["short", "no_key", "long"])
    )
    report_df = spark.read.parquet(str(tmp_path / "line_report"))
    assert collect_sorted_rows(report_df) == [(1, 2, 3, 1), (2, 0, 0, 0)]


def test_etl_does_not_broadcast_yearly_modules(spark, tmp_path, monkeypatch):
    plans = []

    def write_master_spy(master_df, *args):
        plans.append(physical_plan(master_df))
        write_master(master_df, *args)

    monkeypatch.setattr("hearthscore.plans.etl.write_master", write_master_spy)
    write_files(tmp_path / "raw" / "2023", YEAR_FILES)
    summary_df = run_etl(spark, str(tmp_path / "raw"), str(tmp_path / "masters"))
    assert collect_sorted_rows(summary_df.select("row_count")) == [(1,), (4,)]
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
