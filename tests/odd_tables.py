"""Synthetic edge-case input tables. They contain no real patient data, and all corruption is intentional."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tamiz.dictionary import CLASSICAL_MODELS, KEY, MODELS, SCHEMA
from tamiz.schema import Field, FieldKind

NUM_PATIENTS = 400
START = datetime(2025, 1, 1, 22, tzinfo=UTC)
NOMINAL_TEXTS = [
    *["Urbana"] * 3,
    "Rural",
    "urbana ",
    "a,b",
    'say "hi"',
    "it's ${x}\\",
    "ñ",
    "\U0001f3e5",
    "Ａ",
]
INVALID_CELLS = {
    FieldKind.DOUBLE: [None, math.nan, math.inf, -math.inf],
    FieldKind.FLAG: [None, 2, 9, -1],
    FieldKind.INT: [None],
    FieldKind.TEXT: [None],
    FieldKind.ORDINAL: [None, "baja", "Alto ", ""],
    FieldKind.DECIMAL_TEXT: [
        None,
        "",
        "2.418,75",
        "913,40 EUR",
        "1e3",
        "12,",
        ",5",
        "7\n",
        "\t7",
        "+3",
        "٣",
    ],
}
_ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "string": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "gain": pa.float64(),
        "cover": pa.float64(),
        "value": pa.float64(),
    }
)
SPLIT_POINTS = {
    "glucosa": [90.0, 100.0, 110.0],
    "edad": [1.0, 3.0, 7.5],
    "fumador": [0.5],
    "n_mutaciones": [1.0, 2.5],
    "nivel_ingresos": [0.5, 2.0],
    "zona_Urbana": [0.5],
    "estado_civil_a,b": [0.5],
}


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all ten input tables."""
    rng = random.Random(7)
    for name in SCHEMA.collections:
        write_collection(data_dir, name, _make_collection_rows(rng, name))
    write_deliveries(data_dir, _make_deliveries(rng))
    score_key_types = {
        "run_id": pa.int64(),
        "modelo": pa.string(),
        "split": pa.string(),
        KEY: pa.string(),
    }
    _write(
        data_dir,
        "predicciones",
        _scores(rng),
        **score_key_types,
        label=pa.int32(),
        score=pa.float64(),
        scored_at=_TIMESTAMP_TYPE,
    )
    _write(
        data_dir,
        "historial",
        _make_training_logs(rng),
        run_id=pa.int64(),
        epoch=pa.int32(),
        val_loss=pa.float64(),
    )
    trees = [
        (i, "forest" if i % 2 else "boost_sampled", random_tree(rng, depth=i % 7))
        for i in range(14)
    ]
    _write(
        data_dir,
        "arboles",
        trees,
        tree_id=pa.int64(),
        modelo=pa.string(),
        nodes=pa.list_(_NODE_TYPE),
    )


def write_collection(data_dir: Path, name: str, rows: list[list]) -> None:
    """Write one collection to Parquet. The first value of each row is the patient key."""
    _write(
        data_dir,
        name,
        rows,
        **{
            field.name: _ARROW_TYPES[field.raw_type]
            for field in SCHEMA.keyed_fields(name)
        },
    )


def write_deliveries(
    data_dir: Path, files: list[tuple[int, str, int, str | None]]
) -> None:
    """Write the deliveries table from (file_id, collection, hours after START, content) tuples."""
    rows = [
        (file_id, name, "export.csv", START + timedelta(hours=hours), content)
        for file_id, name, hours, content in files
    ]
    column_types = {
        "file_id": pa.int64(),
        "coleccion": pa.string(),
        "file_name": pa.string(),
    }
    _write(
        data_dir,
        "ficheros",
        rows,
        **column_types,
        exported_at=_TIMESTAMP_TYPE,
        content=pa.string(),
    )


def make_valid_row(rng: random.Random, collection: str, key: str | None) -> list:
    """Generate a row for the collection with a valid value in every field."""
    return [
        key,
        *(_make_valid_cell(rng, field) for field in SCHEMA.collections[collection]),
    ]


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate the nodes of an unbalanced tree that often splits on the same feature repeatedly along a path."""
    nodes = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node_index = len(nodes)
        nodes.append({"cover": cover, "value": rng.random()})
        if remaining_depth and (remaining_depth == depth or rng.random() < 0.8):
            feature = rng.choice(list(SPLIT_POINTS))
            left_cover = cover * rng.choice([0.125, 0.25, 0.5, 0.75])
            nodes[node_index] |= {
                "feature": feature,
                "threshold": rng.choice(SPLIT_POINTS[feature]),
                "gain": rng.uniform(1, 9),
                "left_child": build_subtree(remaining_depth - 1, left_cover),
                "right_child": build_subtree(remaining_depth - 1, cover - left_cover),
            }
        return node_index

    build_subtree(depth, 4096.0)
    return nodes


def _write(data_dir: Path, name: str, rows: list, **column_types: pa.DataType) -> None:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(column_types))
    pq.write_table(table, data_dir / f"{name}.parquet", write_statistics=False)


def _make_valid_cell(rng: random.Random, field: Field) -> object:
    match field.kind:
        case FieldKind.DOUBLE:
            return (
                0.1
                if field.name == "creatinina"
                else round(rng.gauss(100, 15), 1) * rng.choice([1] * 40 + [10])
            )
        case FieldKind.FLAG:
            return int(field.name == "alcohol" or rng.random() < 0.3)
        case FieldKind.INT:
            return rng.choice([0, rng.randrange(-1, 15)])
        case FieldKind.ORDINAL:
            return rng.choice(field.levels)
        case FieldKind.DECIMAL_TEXT:
            return rng.choice(["{},25", " {},5 ", "{}.75", "{}", "-{},1"]).format(
                rng.randrange(1, 900)
            )
    # Insurance type is high-cardinality, with nearly as many categories as patients.
    if field.name == "tipo_seguro" and rng.random() < 0.5:
        return f"plan {rng.randrange(300)}"
    return rng.choice(NOMINAL_TEXTS)


def _make_possibly_invalid_row(
    rng: random.Random, collection: str, key: str | None
) -> list:
    row = make_valid_row(rng, collection, key)
    for index, field in enumerate(SCHEMA.collections[collection], 1):
        if rng.random() < (0.04 if field.kind is FieldKind.DECIMAL_TEXT else 0.005):
            row[index] = rng.choice(INVALID_CELLS[field.kind])
    return row


def _make_collection_rows(rng: random.Random, name: str) -> list[list]:
    keys = [f"P{i}" for i in range(NUM_PATIENTS) if rng.random() > 0.01]
    keys += ["", " P1", "p2", "o'${k}", None, None]
    keys += rng.sample(keys, 4) + ["P5"] * (
        NUM_PATIENTS // 2 if name == "economicos" else 0
    )
    rows = [_make_possibly_invalid_row(rng, name, key) for key in keys]
    rows += rng.sample(rows, 30) + [rows[9]] * (
        NUM_PATIENTS // 2 if name == "clinicos" else 1
    )
    rng.shuffle(rows)
    return rows


def _make_csv_export(rng: random.Random, name: str, keys: list[str]) -> str:
    header = [field.name for field in SCHEMA.keyed_fields(name)]
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.05))
    extra_columns = rng.choice([[], [], ["lote"], [header[-1]]])
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(
        [
            rng.choice([header[i], header[i].upper(), f" {header[i]}  "])
            for i in column_order
        ]
        + extra_columns
    )
    for key in keys:
        row = _make_possibly_invalid_row(rng, name, key)
        if rng.random() < 0.05:
            row[rng.randrange(len(row))] = rng.choice(
                ["NA", "NaN", " NA", " 01 ", "1.0", "12345678901", "1e2", "sí"]
            )
        writer.writerow([row[i] for i in column_order] + ["x"] * len(extra_columns))
        if rng.random() < 0.05:
            buffer.write(
                rng.choice(
                    ["", "  ", f"{key},1", f'{key},"open', "," * 20, 'in"side,"a""b"c']
                )
                + "\n"
            )
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def _make_deliveries(rng: random.Random) -> list[tuple]:
    keys = [f"P{i}" for i in range(NUM_PATIENTS - 60, NUM_PATIENTS + 40)]
    contents = [
        (name, _make_csv_export(rng, name, rng.choices(keys, k=45)))
        for name in SCHEMA.collections
        for _ in range(6)
    ]
    contents += [
        ("generales", text)
        for text in (None, "", "\n", f"{KEY},vive", f'"{KEY},vive\nP1,1\n')
    ]
    contents.append(
        (
            "bioquimicos",
            _make_csv_export(
                rng, "bioquimicos", rng.choices(keys[:50] + ["P5"] * 25, k=4_500)
            ),
        )
    )
    files = [
        (100 - i, name, rng.randrange(4), text)
        for i, (name, text) in enumerate(contents)
    ]
    return files + rng.sample(files, 5) + [files[0]] * 20


def _make_score(
    rng: random.Random, run_id: int, model: str, label: int | None
) -> float | None:
    score = min(1.0, max(0.0, rng.gauss(0.6 if label else 0.4, 0.25)))
    if rng.random() < 0.02:
        return rng.choice([None, math.nan, -0.1, 1.5])
    return (
        0.5
        if (run_id, model) == (0, "logistic")
        else round(score, 2 if model == "forest" else 5)
    )


def _scores(rng: random.Random) -> list[tuple]:
    """Generate prediction rows whose runs cover different edge cases.

    Run 0 is a hot key, run 1 has a null label, run 2 is misaligned across models,
    run 3 has no validation split, run 4 has no positives and run 5 has no network model.
    """
    rows = []
    for run_id, size in enumerate([300, 60, 60, 40, 30, 4, 1]):
        for split in ["test"] if run_id == 3 else ["val", "test"]:
            labels = [int(run_id != 4 and rng.random() < 0.3) for _ in range(size)]
            if run_id == 1:
                labels[size // 2] = None
            for model, (i, label) in product(
                CLASSICAL_MODELS if run_id == 5 else MODELS, enumerate(labels)
            ):
                score = _make_score(rng, run_id, model, label)
                recorded_label = (
                    rng.choice([None, -1, 1])
                    if (run_id, model) == (2, "network") and i < 9
                    else label
                )
                if (run_id, model, i) != (2, "forest", 20):
                    rows.append(
                        (
                            run_id,
                            model,
                            split,
                            f"P{i}",
                            recorded_label,
                            score,
                            START + timedelta(hours=i % 30),
                        )
                    )
    return rows + rng.sample(rows, 200) + [rows[-1]] * 2_000


def _make_training_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id, num_epochs in enumerate([600, 120, 60, 40, 40, 13, 1]):
        for epoch in range(num_epochs):
            loss = round(1 - min(epoch, 90) * 0.00004 + rng.random() * 0.0003, 5) * (
                -1 if run_id == 2 else 1
            )
            loss = (
                rng.choice([None, math.nan, -math.inf])
                if run_id == 5 or rng.random() < 0.08
                else loss
            )
            rows += [(run_id, epoch, loss)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows
