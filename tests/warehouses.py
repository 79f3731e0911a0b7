"""Small warehouse datasets for tests. All rows, including the corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_TEXT_STATE_SCHEMA = pa.struct(
    {"joined": _TEXT, "uniq": pa.list_(_TEXT), "has_null": pa.bool_(), "n": _ID}
)
_NUMERIC_STATE_SCHEMA = pa.struct(
    {"total": _REAL, "lowest": _REAL, "highest": _REAL, "n": _ID}
)

TABLE_COLUMNS = {
    "person_rows": {
        **dict.fromkeys(("batch_id", "line_no", "feed_id"), _ID),
        **dict.fromkeys(("written_at", "received_at"), _TIME),
        **dict.fromkeys(("name", "age", "salary"), _TEXT),
    },
    "csv_files": {
        **dict.fromkeys(("file_id", "feed_id"), _ID),
        **dict.fromkeys(("dir_path", "file_name"), _TEXT),
        "modified_at": _TIME,
        "csv_text": _TEXT,
    },
    "persons": {
        **dict.fromkeys(("person_id", "feed_id"), _ID),
        "name": _TEXT,
        "age": pa.int32(),
        "salary": _REAL,
    },
    "saved_states": {
        **dict.fromkeys(("state_id", "run_id", "feed_id"), _ID),
        "name_state": _TEXT_STATE_SCHEMA,
        **dict.fromkeys(("age_state", "salary_state"), _NUMERIC_STATE_SCHEMA),
    },
    "batch_log": {
        "entry_id": _ID,
        **dict.fromkeys(("file_path", "change_kind"), _TEXT),
        **dict.fromkeys(("batch_id", "declared_rows"), _ID),
        "changed_at": _TIME,
    },
    "batch_reviews": {"batch_id": _ID, "faulty": pa.int32()},
    "column_labels": {"file_id": _ID, "field_no": _ID, "field_role": _TEXT},
    "feeds": {"feed_id": _ID, "parent_feed_id": _ID, "feed_name": _TEXT},
    "profile_limits": {
        **dict.fromkeys(("limit_id", "feed_id"), _ID),
        **dict.fromkeys(("field_name", "statistic"), _TEXT),
        **dict.fromkeys(("lower_limit", "upper_limit"), _REAL),
    },
}

START_TIME = datetime(2023, 12, 20)
LARGE_ID = 2**40
NAMES = [
    *(None, "", " ", "null", "Ann", "ann", " Ann\t", "Ann Lee", "Ann  Lee", "Lee, Ann"),
    *("Zoë", "Zoë", "ZOË", "\U00020bb7 Bo", "Ａ Bo", 'Bo "B" Ek', "a|b\nc"),
    "x" * 5000,
]
NUMBERS = [
    *(
        None,
        "",
        " ",
        "41",
        "041",
        "+41",
        " 41\t",
        "41.5",
        "12.",
        ".5",
        "4.08E+04",
        "12d",
        "7F",
    ),
    *(
        "-1",
        "0",
        "9.999",
        "100",
        "999",
        "n/a",
        "41 yrs",
        "40,814",
        "$40814",
        "1_000",
        "1e",
        ".",
    ),
]
NON_FINITE_STRINGS = ["NaN", "nan", "Infinity", "-inf", "+INF"]
# Three records, plus a line of control characters before the header, a form feed and a DOS EOF
# marker. Two of the records have 21,000 fields, one with quotes and one without.
MALFORMED_CSV = (
    f'\x01\x00\nName,age,salary\nAnn,1,2\n\x0c\nBo,3,4{",x" * 20_997}\n'
    f'"C, D",5,6{"," * 20_997}\n\x1a'
)


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every warehouse table as Parquet, including empty files for tables without rows."""
    for name, columns in TABLE_COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, contents_by_path: dict[str, str]) -> str:
    """Write text files to their relative paths under the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for relative_path, text in contents_by_path.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(text.encode())
    return str(output_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, non-finite values, cycles and unsafe paths."""
    rng = random.Random(7)
    return {
        "person_rows": _generate_person_rows(rng),
        "csv_files": _generate_csv_files(rng),
        "persons": _generate_persons(rng),
        "saved_states": _generate_saved_states(rng),
        "batch_log": _generate_batch_log(rng),
        "batch_reviews": [(1, 1), (2, 0), (3, None), (4, 1), (5, 7), (-3, 0), (999, 1)],
        "column_labels": [
            (5, 1, "name"),
            (5, 2, "age"),
            (8, 3, "salary"),
            (6, 1, "Name"),
        ],
        "feeds": [
            *(
                (1, None, "root"),
                (2, 1, None),
                (3, 2, "leaf"),
                (4, 404, "orphan"),
                (9, 9, "loop"),
            ),
            *(
                (5, 6, "cycle"),
                (6, 7, "cycle"),
                (7, 5, "cycle"),
                (LARGE_ID, 7, "below a cycle"),
            ),
            *(
                (100 + depth, 99 + depth if depth else 3, "chain")
                for depth in range(20)
            ),
        ],
        "profile_limits": [
            (1, None, "age", "min", 0.0, None),
            (2, None, "salary", "count", 1.0, math.nan),
            (3, 1, "salary", "avg", math.nan, 50.0),
            (4, 3, "age", "sum", None, None),
            (5, 404, "age", "max", 0.0, 1.0),
            (6, 8, "salary", "sum", 0.0, 0.0),
            (7, 1, "Age", "max", 0.0, 1.0),
            (8, None, "age", "median", 0.0, 1.0),
            (9, None, "age", "min", -1.0, -1.0),
        ],
    }


def _generate_person_rows(rng: random.Random) -> list[tuple]:
    salaries_by_feed = {
        3: NUMBERS + NON_FINITE_STRINGS,
        4: ["-5", "-2.5"],
        5: ["0.1"],
        8: [None, ""],
    }
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(40),
    ]
    rows = []
    for _ in range(1500):
        feed_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 8, 119, LARGE_ID])
        written_at = START_TIME + timedelta(
            days=rng.choice([0, 1, 6, 7, 12, 45, 49, 110]), hours=23
        )
        row_key = (
            rng.choice([1, 2, 3, 4, 5, 6, -3, LARGE_ID]),
            rng.randrange(-70, 2100, 9),
            feed_id,
        )
        age = rng.choice(NUMBERS + NON_FINITE_STRINGS if feed_id == 3 else NUMBERS)
        name = (
            None
            if feed_id == 8
            else rng.choice([*NAMES, f"Person {rng.randrange(40)}"])
        )
        salary = rng.choice(salaries_by_feed.get(feed_id, NUMBERS))
        rows.append(
            (*row_key, written_at, written_at + rng.choice(delays), name, age, salary)
        )
    late_only_feed_row = (
        7,
        1,
        6,
        START_TIME,
        START_TIME + timedelta(days=3),
        "Late",
        "30",
        "1",
    )
    return [*rows, *rows[:100], *[rows[0]] * 1200, late_only_feed_row]


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    def format_field(value: str | None) -> str:
        skip_quoting = value is None or (value and not set(value) & set(',"'))
        return value or "" if skip_quoting else '"' + value.replace('"', '\\"') + '"'

    def generate_lines(count: int, numbers: list[str | None]) -> str:
        names = [name for name in NAMES if "\n" not in (name or "")]
        records = (
            (rng.choice(names), *rng.choices(numbers, k=2)) for _ in range(count)
        )
        return "".join(",".join(map(format_field, record)) + "\n" for record in records)

    valid_csv = "Name,age,salary\nAnn,30,-0.125\n,40,-2\n"
    files = [
        ("nothing", ""),
        ("nothing", "﻿"),
        ("nothing", " \t\r\n\n"),
        ("only header", "Name,age,salary"),
        ("clean (1)", valid_csv),
        ("clean (1)", valid_csv),
        (
            "../up/*{a,b}",
            "﻿\n  \r\nNAME , Age,salary\r\nBo,1,2\rCy,3\r\n\t\nDi,4,5,6\r\n,\n",
        ),
        ("a=b", "Name,age,salary\n" + generate_lines(300, NUMBERS)),
        ("a=b", "salary,Name,age\n1,Ann,2\nsalary,Name,age\n#3,Bo,4"),
        ("", '"Name","age",,"salary",name\n"Lee, \\"A\\"","",x,"1,5",other\n""\n'),
        ("_hidden", "Ann,30,100\nBo,40,200\n"),
        ("d" * 400, "Name,age,salary\n" + generate_lines(20, NON_FINITE_STRINGS)),
        ("café %20+", 'Äge,Name\nback\\slash,"two\\\\slashes"\n'),
        ("hostile", MALFORMED_CSV),
        ("copies", valid_csv),
        ("copies", ""),
    ]
    file_names = [
        "roster (1).csv",
        "roster (1).csv",
        "_x.csv.gz",
        "../é:?.csv",
        "",
        "n" * 300,
    ]
    file_ids = [*range(1, len(files) - 1), -4, LARGE_ID]
    return [
        (
            file_id,
            len(directory) % 5,
            directory,
            rng.choice(file_names),
            datetime(1999, 1, 1),
            text,
        )
        for file_id, (directory, text) in zip(file_ids, files, strict=True)
    ]


def _generate_persons(rng: random.Random) -> list[tuple]:
    salaries_by_feed = {
        1: [rng.lognormvariate(10, 1) for _ in range(400)] + [None, math.nan, 1e9],
        2: [4e9 + rng.randrange(1000) / 8 for _ in range(200)],
        3: [None, None],
        4: [0.1] * 7,
        5: [math.inf, -math.inf, 5.0],
        6: [-5.0, -2.0],
        7: [100.0] * 9 + [1000.0],
        LARGE_ID: [100.0] * 10 + [1000.0],
    }
    pairs = [
        (feed_id, salary)
        for feed_id, values in salaries_by_feed.items()
        for salary in values
    ]
    ages = [None, -1, 0, 25, 40, 41, 999]
    return [
        (i - 5, feed_id, "Ann", rng.choice(ages), salary)
        for i, (feed_id, salary) in enumerate(pairs)
    ]


def _generate_saved_states(rng: random.Random) -> list[tuple]:
    text_states = [
        None,
        ("ghost", ["ghost"], True, 0),
        ("ghost", ["ghost"], True, None),
        ("", [""], False, 1),
        ("Ann, null, Ann", ["Ann", None, "Ann"], True, 3),
        ("null, Bo", ["null", "Bo"], None, 2),
        ("Cy", None, False, 2_000_000_000),
    ]
    numeric_states = [
        None,
        (0.0, 1.7976931348623157e308, 5e-324, 0),
        (9.0, 9.0, 9.0, -1),
        (0.125, -0.001, 2.675, 3),
        (None, None, 1.005, 2),
        (-7.0, -5.0, -2.0, 2_000_000_000),
    ]
    rows = [
        (
            i * 300 - 2000,
            i % 11,
            i % 4,
            rng.choice(text_states),
            *rng.choices(numeric_states, k=2),
        )
        for i in range(60)
    ]
    null_text_row = (
        LARGE_ID,
        20,
        9,
        (None, ["Di"], False, 1),
        (1.0, math.nan, 1.0, 1),
        None,
    )
    non_finite_row = (
        LARGE_ID + 1,
        20,
        9,
        text_states[4],
        numeric_states[3],
        (math.nan, -math.inf, math.inf, 2),
    )
    return [
        *rows,
        *rows[:9],
        null_text_row,
        non_finite_row,
        (LARGE_ID + 2, 21, 10, None, None, None),
    ]


def _generate_batch_log(rng: random.Random) -> list[tuple]:
    entries = [
        (
            entry_id,
            rng.choice([f"path {i}" for i in range(14)] + ["PATH 1", ""]),
            rng.choice(["put", "put", "put", "delete", "PUT", "touch"]),
            rng.choice([1, 2, 3, -3, LARGE_ID, 404, None]),
            rng.choice([None, 0, 1, 130, 500]),
            START_TIME + timedelta(days=rng.randrange(3)),
        )
        for entry_id in range(70)
    ]
    delete_entry = (70, "gone", "delete", 5, None, START_TIME + timedelta(days=1))
    older_put_entry = (71, "gone", "put", 7, 1, START_TIME)
    return [*entries, *entries[:5], delete_entry, older_put_entry]
