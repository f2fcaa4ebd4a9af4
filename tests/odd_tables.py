"""Small edge-case tables for tests. All data is synthetic, and much of it is intentionally malformed."""

import io
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise import sky
from foldwise.queries import roster
from foldwise.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=UTC)
INVALID_VECTORS = [
    None,
    [],
    [0.5, 0.5],
    [0.25] * 4,
    [None, 0.5, 0.5],
    [nan, 0.5, 0.5],
    [inf, 0.0, 0.0],
]
EDGE_CASE_VECTORS = [
    [0.0] * 3,
    [1.0, 0.0, 0.0],
    [0.4, 0.4, 0.2],
    [0.0, 0.5, 0.5],
    [0.6, 0.3, 0.1],
    [0.1, 0.2, 0.7],
]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    " 0.5",
    "0.5 ",
    "nan",
    "inf",
    "1e999",
    "0x1p-1",
    "1f",
    "1_0",
    ".",
    "+.5",
    "5.",
    "1E-3",
    "-0",
]


def write_table(data_dir, name: str, rows, part: str | None = None) -> None:
    """Write rows to the Parquet table ``name``, as an additional part file if ``part`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = Path(data_dir, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def to_npy_bytes(matrix, dtype="<f8", order="C") -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, np.array(matrix, dtype, order=order))
    return buffer.getvalue()


def _features(rng: Random) -> list:
    """Generate a feature row. Declination is mostly one value, ``r`` is constant, ``i`` is null, ``z`` has zero IQR."""
    return [
        rng.choice([None, -0.0, 0.0, -0.01, 0.01, 1e19, 2e19, rng.uniform(0, 4)]),
        rng.choice([None, 7.5, 7.5, 7.5, 7.5 + 1e-9, -0.0, rng.uniform(-3, 9)]),
        rng.choice([None, rng.uniform(18, 21), 19.0]),
        round(rng.uniform(18, 21), 1),
        0.1,
        None,
        rng.choice([0.0] * 9 + [10.0]),
        rng.choice([None, -1e-6, 0.0, 0.05, 0.3, 1.0, rng.random(), 40.0]),
        rng.choice([None, "", "M", "m", "M ", "é", "￿", "\U0001f600", "it's"]),
        rng.choice([None, "Red", "Blue"]),
    ]


def _make_vector(rng: Random, label: str | None) -> list | None:
    draw = rng.random()
    if draw < 0.04:
        return rng.choice(INVALID_VECTORS)
    if draw < 0.3:
        return rng.choice(EDGE_CASE_VECTORS)
    weights = [
        rng.random() + (label == class_name) * rng.random()
        for class_name in sky.CLASSES
    ]
    return [round(weight / sum(weights), 2) for weight in weights]


def _make_csv_files(rng: Random, ids: list[int]) -> dict[str, list[list[str]]]:
    def make_number() -> str:
        return (
            rng.choice(EDGE_CASE_NUMBER_STRINGS)
            if rng.random() < 0.1
            else str(round(rng.random(), 3))
        )

    def make_fields(n: int) -> str:
        return ",".join(make_number() for _ in range(n))

    edge_case_ids = [
        "",
        "+3",
        "3.0",
        " 4",
        "1e1",
        "9223372036854775807",
        "9223372036854775808",
        "-7",
        "007",
    ]
    id_pool = [*edge_case_ids, *"12345678"]
    unlabelled = [
        f"{rng.choice(id_pool)},{make_fields(8)}, M,{rng.choice(['', 'x'])}"
        for _ in range(60)
    ]
    labelled = [
        f"{line},{rng.choice([*sky.CLASSES * 3, 'star', '', 'QSO,1'])}"
        for line in unlabelled
    ]
    return {
        "keyed.csv": [
            [
                "id,a,b,c",
                *(
                    f"{key},{make_fields(3)}"
                    for key in [*ids[:20], *edge_case_ids, ids[0]]
                ),
                "",
                f"{ids[20]},0.5",
            ],
            [
                "c,x,id,b,a",
                *(
                    f"{make_fields(2)},{key},{make_fields(2)},surplus"
                    for key in ids[21:40]
                ),
            ],
            ["ID,a,b,c", *(f"{key},{make_fields(3)}" for key in ids[40:45])],
            ["id,a,b", *(f"{key},{make_fields(3)}" for key in ids[45:50])],
        ],
        "unnamed.csv": [["id,a,b,c", *(f"{key},{make_fields(3)}" for key in ids)]],
        "positional.csv": [
            ["h", *(make_fields(rng.choice([0, 2, 3, 3, 3, 5])) for _ in range(n))]
            for n in (30, 0, 70)
        ],
        "short.csv": [["0.1,0.2,0.7", make_fields(3), make_fields(3)]],
        "flat.csv": [
            ["h", *(make_fields(rng.choice([1, 1, 2])) for _ in range(n))]
            for n in (31, 1, 0, 60)
        ],
        "a/pretrain.csv": [["h", *labelled[:3]]],
        "b/train.csv": [
            ["h", *labelled[:30], "", labelled[0], "9" * 30_000],
            [labelled[1], *labelled[30:]],
        ],
        "b/test.csv": [["h", *unlabelled, *labelled[:3]]],
        "c/train.csv": [["h", *labelled[:3]]],
    }


def make_edge_case_tables(
    classes=sky.CLASSES, n_train: int = 70, n_test: int = 25
) -> dict[str, list]:
    """Return each table's rows in random order. Some ids appear in both ``sky_train`` and ``sky_test``."""
    rng = Random(7)
    ids = rng.sample(range(-20, 200), 70)
    train = [
        (key, *_features(rng), rng.choice([*classes, classes[0]]))
        for key in ids[:n_train]
    ]
    test = [
        (key, *_features(rng)) for key in [*ids[:5], *range(2**40, 2**40 + 20)][:n_test]
    ]
    labels = {
        "oof": {row[0]: row[-1] for row in train},
        "test": dict.fromkeys(row[0] for row in test),
    }

    def make_predictions(split: str, fraction: float = 0.97) -> list[tuple]:
        keys = [*labels[split], 999]
        return [
            (split, key, _make_vector(rng, labels[split].get(key)))
            for key in keys
            if rng.random() < fraction
        ]

    names = {
        *roster.STACK_BASES,
        *roster.INSPECTED_MEMBERS,
        *sum(roster.DIVERSITY_GROUPS.values(), ()),
        "007",
        "a/b=c '${x}'",
    }
    member_rows = [
        (name, *row)
        for name in sorted(names)
        for split in labels
        for row in make_predictions(split)
    ]
    member_rows += [
        ("Copy", *row[1:]) for row in member_rows if row[:2] == ("tree_a", "oof")
    ]
    member_rows += [
        (name, "oof", 1, vector)
        for name, vector in zip("wxyz", ([None, 1.0], [1.0, None], [1.0, None], None))
    ]

    save_specs = [
        (1, "tree_a", "oof", 5),
        (2, "tree_a", "oof", 1),
        (3, "new", "oof", 2),
        (4, "new", "oof", 2),
    ]
    save_rows = [
        (save_id, member, *row, START + timedelta(hours=hour))
        for save_id, member, split, hour in [*save_specs, (5, "007", "test", 0)]
        for row in make_predictions(split, 0.7)
    ]
    epoch_rows = [
        (
            run,
            f"config{run % 2}",
            run,
            0,
            epoch,
            *row,
            START + timedelta(minutes=rng.randrange(999)),
        )
        for run in range(6)
        for epoch, split in [(1, "oof"), (2, "oof"), (4, "oof"), (4, "test")]
        for row in make_predictions(split, 0.8 if run < 2 else 0.06)
    ]
    terms = ["bias", *sky.MEASUREMENTS[1:], "u_g", "i_z", "unheard_of"]
    tables = {
        "sky_train": train
        + [(500 + n, *train[0][1:]) for n in range(2 * (n_train > 9))],
        "sky_test": test,
        "sky_external": [
            (
                n % 30,
                *_features(rng)[:7],
                rng.choice([-9999.0, 0.5, rng.random()]),
                label,
                rng.choice("ab"),
            )
            for n, label in enumerate(
                [" qso ", "Star", "GALAXY", "\tSTAR", "ſtar", "UNKNOWN", None] * 6
            )
        ]
        * 2,
        "member_predictions": member_rows,
        "member_saves": save_rows + save_rows[::3],
        "epoch_predictions": epoch_rows + epoch_rows[::3],
        "csv_lines": [
            (path, 8 * chunk_index + 1, line_no, line)
            for path, chunks in _make_csv_files(rng, ids).items()
            for chunk_index, lines in enumerate(chunks)
            for line_no, line in enumerate(lines, 1)
        ],
        "npy_pieces": [("matrix.npy", 3, to_npy_bytes([[0.25, 0.25, 0.5]] * 9, "<f4"))],
        "base_manifest": [
            ("keyed.csv", "k", "oof", "keyed", ["a", "b", "c"]),
            ("unnamed.csv", "k", "test", "keyed", None),
            ("absent.csv", "gone", "oof", "keyed", ["a", "b"]),
            ("positional.csv", "p", "oof", "positional", None),
            ("short.csv", "p", "test", "positional", None),
            ("flat.csv", "f", "oof", "flat", None),
            ("lost.csv", "f", "test", "flat", None),
            ("matrix.npy", "n", "test", "npy", None),
            ("sheet.xls", "n", "oof", "spreadsheet", None),
        ],
        "submission_scores": [
            (
                n,
                member,
                START + timedelta(hours=n % 2),
                rng.choice([None, rng.random(), 0.5]),
                None,
            )
            for n, member in enumerate(
                ["tree_a", "Tree_a", "mlp_ens", None, "stranger"] * 5
            )
        ],
        "model_weights": [
            (
                head,
                term,
                rng.random(),
                rng.random(),
                *(rng.gauss(0, scale) for _ in sky.CLASSES),
            )
            for head, scale in [(0, 0.1), (3, 0.3), (7, 1e6)]
            for term in terms[head % 2 :]
        ]
        + [(9, "unheard_of", 0.0, 1.0, 1.0, 2.0, 3.0)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
