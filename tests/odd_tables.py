"""Small test tables of edge-case values. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

KEYS = [
    None,
    "",
    " ",
    "\t",
    "1 12",
    "11 2",
    "112",
    "0001  1",
    " 0001\t1",
    "0001\x0b1\n",
    "1 1",
]
KEYS += ["0001\xa01", "a 1", "A 1", 'q"1, 2', *(f"{n:04d} 2" for n in range(30))]
TEXT = [
    None,
    "",
    " ",
    "0",
    "1",
    "2",
    "3",
    "8",
    "98",
    " 2",
    "02",
    "2.7",
    "-1",
    "1,0",
    "NaN",
    "x",
]
TEXT += [
    "1e999",
    "1e0",
    "+.5",
    "3.",
    "1d",
    "0x1",
    "Infinity",
    "\t3\n",
    "\xa02",
    "\x012",
    "a\nb",
]
CODES = [None, 0, 0, 1, 2, 3, 11, 21, 96, -1]
LOAD_TIMES = [
    datetime(2024, 1, 5),
    datetime(2024, 9, 30, 23, 59),
    datetime(2024, 10, 1),
]
SENT_TIMES = [
    None,
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59),
    datetime(2025, 4, 15),
]
JSON_VALUES = ["0", "1", "2", "2.0", '"3"', "true", "false", '" 4 "', "1e1", "-7"] * 6
JSON_VALUES += ["null", '"true"', "1e999", '"NaN"', "[1]", '{"M14": 1}', '""', '"1d"']
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    "[]",
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "{'M14': 1}",
]
PROBABILITIES = [
    None,
    [],
    [0.3],
    [0.5, None],
    [0.0, math.nan],
    [0.0, math.inf],
    [2.0, -1.0],
]
PROBABILITIES += [
    [1 - p, p] for p in (0.0, 0.03125, 0.07, 0.12345, 0.29, 0.5, 0.57, 1.0, 1.5)
]
HEADERS = {
    "births": [" CaseId ;MIDX;m14;M15;M99", 'ID1;M15;"CASEID";M14;MIDX;M13'],
    "birth_extra": ["CASEID;IDX94;OBS", "ID1;Midx ;CASEID"],
    "respondents": ["CASEID;V501;V190", 'ID1;CASEID;V012;"A;B";V701'],
    "violence": ["CASEID;D113", "d105a;CASEID;D101B;D103A"],
}
VIOLENCE_COLUMNS = [
    *(f"d101{c}" for c in "abcdef"),
    *(f"d105{c}" for c in "abcdefghij"),
]
MODULE_COLUMNS = {
    "births": ["midx", "m13", "m14", "m15", "m17", "m19"],
    "birth_extra": ["idx94", "s410", "s411", "obs"],
    "respondents": ["v012", "v025", "v190", "v501", "v701", "v714", "v743a", "v743b"],
    "violence": [*VIOLENCE_COLUMNS, "d103a", "d106", "d113"],
}
TEXT_PREFIXES = ("m13", "m14", "s410", "obs", "v701", "v743", "d103", "d105")


def write(output_dir: Path, rows: int = 150, seed: int = 7) -> None:
    """Write all nine tables to ``output_dir``. With ``rows=0``, only the two metadata tables have data."""
    choice = random.Random(seed).choice
    tables = {
        name: _make_module(choice, columns, rows)
        for name, columns in MODULE_COLUMNS.items()
    }
    tables |= (
        _make_archive(choice, 4 * rows)
        | _make_requests(choice, 2 * rows)
        | _make_predictions(choice, rows)
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _make_module(choice, columns: list[str], n_rows: int) -> pa.Table:
    def sample_value(name: str):
        if name in ("midx", "idx94"):
            return choice([None, 1, 1, 2])
        values = TEXT if name.startswith(TEXT_PREFIXES) else CODES
        return (
            choice(values)
            if name not in VIOLENCE_COLUMNS or choice(range(5)) == 0
            else None
        )

    rows = [
        (
            choice(KEYS),
            *map(sample_value, columns),
            choice(LOAD_TIMES[:2] * 6 + LOAD_TIMES),
        )
        for _ in range(n_rows)
    ]
    rows += [(f"{columns[0]} {n}", *row[1:]) for n, row in enumerate(rows[:5])] + rows[
        :10
    ]
    column_types = {
        n: pa.string() if n.startswith(TEXT_PREFIXES) else pa.int32() for n in columns
    }
    return _make_table(
        rows, caseid=pa.string(), **column_types, loaded_at=pa.timestamp("us")
    )


def _make_archive(choice, n_rows: int) -> dict[str, pa.Table]:
    files = [
        (2020 + n, name, lines[n]) for name, lines in HEADERS.items() for n in (0, 1)
    ]
    files += [(2022, "births", "MIDX;M14"), (2023, "births", "CASEID;M14")]
    files = [(file_id, *file) for file_id, file in enumerate(files)]
    values_by_column = {
        "CASEID": [
            "",
            " ",
            '" "',
            "01 1",
            '"01 1"',
            "011",
            "1 1",
            "02\xa01",
            '"0;3"',
            "4",
            "5",
        ],
        "MIDX": ["", "1", "1", "2", " ", "01"],
        "IDX94": ["", "1", "2"],
        "ID1": ["2021", "+7", "3000000000"],
        "V012": ["20", " 31", "NaN", "99999999999999999999"],
        "M15": ["", "11", "21", "-2147483648"],
        "M99": [""],
        "OBS": ["", '"a;b"', "back\\slash", '""'],
    }
    lines = []
    for line_id in range(n_rows):
        file_id, *_, header = choice(files[:-1])
        columns = [
            name.strip(' "').upper() for name in header.replace("A;B", "AB").split(";")
        ]
        fields = [choice(values_by_column.get(name, TEXT[1:20])) for name in columns]
        fields = choice([fields] * 12 + [fields[:-1], [*fields, ""], [""], [" \t"]])
        lines.append((line_id, choice([file_id] * 30 + [99]), ";".join(fields)))
    string_type, long_type = pa.string(), pa.int64()
    return {
        "module_files": _make_table(
            files,
            file_id=long_type,
            survey_year=pa.int32(),
            module_name=string_type,
            header_line=string_type,
        ),
        "module_lines": _make_table(
            lines, line_id=long_type, file_id=long_type, line_text=string_type
        ),
    }


def _make_requests(choice, n_rows: int) -> dict[str, pa.Table]:
    def make_body() -> str | None:
        names = ["M14", "V501", "V714", "V701", "M13", "V743A", "D113"]
        names = choice(
            [names] * 6 + [names[1:], [*names, "V714"], ["m14", *names[1:], "V190"]]
        )
        members = ", ".join(
            f"{json.dumps(name)}: {choice(JSON_VALUES)}" for name in names
        )
        return choice([f"{{{members}}}"] * 5 + [choice(MALFORMED_BODIES)])

    routes = ["embarazo", "violencia"] * 6 + [None, "", "Embarazo", "violencia "]
    rows = [
        (n, choice([1, 1, 2, 3, n]), choice(SENT_TIMES), choice(routes), make_body())
        for n in range(n_rows)
    ]
    string_type = pa.string()
    long_type = pa.int64()
    timestamp_type = pa.timestamp("us")
    table = _make_table(
        rows,
        request_id=long_type,
        caller_id=long_type,
        sent_at=timestamp_type,
        route=string_type,
        body=string_type,
    )
    return {"score_requests": table}


def _make_predictions(choice, n_rows: int) -> dict[str, pa.Table]:
    classes = [0.0, 1.0] * 6 + [0.5, 2.0, math.nan]
    rows = [
        (row_id, model_id, choice(classes), choice(classes), choice(PROBABILITIES))
        for model_id in (1, 2, 3, 99)
        for row_id in range(model_id % 4, n_rows)
    ]
    rows += [
        (row_id, 4, 0.0, choice(classes), [0.5, 0.5]) for row_id in range(n_rows // 10)
    ]
    rows += [
        (n, model_id, n % 2, 1.0, [0.0, n % 2])
        for model_id in (6, 7)
        for n in range(n_rows // 10)
    ]
    run_id_by_model = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3}
    models = [
        (n, run_id, "RIESGO_EMBARAZO", f"C{n}", 9 - n)
        for n, run_id in run_id_by_model.items()
    ]
    string_type = pa.string()
    long_type = pa.int64()
    double_type = pa.float64()
    output_types = {
        "label": double_type,
        "prediction": double_type,
        "probability": pa.list_(double_type),
    }
    return {
        "holdout_scores": _make_table(
            rows + rows[:20], row_id=long_type, model_id=long_type, **output_types
        ),
        "past_models": _make_table(
            models,
            model_id=long_type,
            run_id=long_type,
            study=string_type,
            candidate=string_type,
            fit_order=pa.int32(),
        ),
    }
