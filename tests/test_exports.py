"""Tests for CSV exports. All records are synthetic, and any corruption is intentional."""

import csv
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tamiz.dictionary import KEY, SCHEMA
from tamiz.errors import DataCheckError
from tamiz.plans.cohort import build_cohort, collections_from_csv
from tamiz.schema import FieldKind
from tamiz.session import override_settings
from tamiz.sources.exports import read_records
from tamiz.sources.inputs import EXPORT_SCHEMA
from tamiz.sources.landing import land_exports
from tamiz.sources.tables import read_csv
from tests.support import collect_sorted_rows

CLOSED_FIELD_PATTERN = r'("(?:[^"]|"")*+"|(?!"))[^,]*+'


def reference_value(field, text):
    """Parse a CSV cell into the value used for comparison, or return None if it is missing or invalid."""
    if text in (None, "", "NA", "NaN"):
        return None
    if field.kind in (FieldKind.TEXT, FieldKind.ORDINAL):
        return text if field.kind is FieldKind.TEXT or text in field.levels else None
    if field.kind is FieldKind.DECIMAL_TEXT:
        return text if re.fullmatch(r" *-?[0-9]+([,.][0-9]+)? *", text) else None
    if not re.fullmatch(
        (
            r" *-?[0-9]+(\.[0-9]+)? *"
            if field.kind is FieldKind.DOUBLE
            else r" *-?[0-9]{1,9} *"
        ),
        text,
    ):
        return None
    return (
        float(text)
        if field.kind is not FieldKind.FLAG or float(text) in (0, 1)
        else None
    )


def reference_cohort(chunks):
    """Parse export chunks with Python's csv module and return the expected cohort and malformed record count."""
    contents = defaultdict(str)
    records = defaultdict(lambda: defaultdict(set))
    malformed_count = 0
    for export_id, name, _, content in sorted(
        {tuple(chunk.values()) for chunk in chunks}
    ):
        contents[name, export_id] += content
    for (name, _), content in contents.items():
        header_line, *lines = re.split(r"\r?\n", content.removeprefix("\ufeff"))
        header = [
            column.strip(" ").lower() for column in next(csv.reader([header_line]))
        ]
        for line in filter(None, lines):
            cells = next(csv.reader([line]))
            if len(cells) != len(header) or not re.fullmatch(
                f"{CLOSED_FIELD_PATTERN}(,{CLOSED_FIELD_PATTERN})*", line
            ):
                malformed_count += 1
                continue
            cells_by_column = dict(zip(header[::-1], cells[::-1], strict=True))
            key, *values = (
                reference_value(field, cells_by_column.get(field.name))
                for field in SCHEMA.keyed_fields(name)
            )
            records[key][name].add(tuple(values))
    patients = []
    for key, records_by_collection in records.items():
        values = [
            value
            for name in SCHEMA.collections
            for record in records_by_collection[name]
            for value in record
        ]
        if (
            key is not None
            and None not in values
            and all(
                len(records_by_collection[name]) == 1 for name in SCHEMA.collections
            )
        ):
            field_values = zip(SCHEMA.fields, values, strict=True)
            cleaned_values = (
                (
                    float(cell.replace(",", "."))
                    if f.kind is FieldKind.DECIMAL_TEXT
                    else cell
                )
                for f, cell in field_values
            )
            patients.append((key, *cleaned_values))
    return sorted(patients), malformed_count


def test_malformed_records_are_preserved_as_raw_lines(spark, tmp_path, either_size):
    malformed_lines = ["P2,6377,03,2", "P3,1", 'P4,"open,2']
    lines = [
        "\ufeffID, Cost ,n,N",
        'P1,"6377,03",1,9',
        *(f"{line},9" for line in malformed_lines),
        "",
        'P5,"a" b"c,x,9',
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.csv").write_text(
        "n,id\n" + "".join(f"{n},Q{n:03}\n" for n in range(300))
    )
    (tmp_path / "c.csv").write_text("")
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = collect_sorted_rows(
            read_records(
                spark, str(tmp_path), {"id": "string", "cost": "string", "n": "int"}
            )
        )
    assert records == [
        *((None, None, None, f"{line},9") for line in malformed_lines),
        ("P1", "6377,03", 1, None),
        ("P5", 'a b"c', None, None),
        *((f"Q{n:03}", None, n, None) for n in range(300)),
    ]


def test_land_exports_deduplicates_and_orders_chunks(spark, tmp_path):
    last_chunk = (7, "generales", 10, "ñ\n")
    chunks = [
        last_chunk,
        (7, "generales", 2, "a,b\n1,"),
        last_chunk,
        (8, "clinicos", 0, ""),
    ]
    assert (
        land_exports(spark.createDataFrame(chunks, EXPORT_SCHEMA), f"{tmp_path}/out")
        == 2
    )
    landed_files = {
        str(path.relative_to(tmp_path / "out")): path.read_text()
        for path in tmp_path.glob("out/*/*")
    }
    assert landed_files == {
        "generales.csv/7.csv": "a,b\n1,ñ\n",
        "clinicos.csv/8.csv": "",
    }


def test_cohort_from_exports_matches_reference_implementation(spark, sample, tmp_path):
    expected_patients, malformed_count = reference_cohort(
        pq.read_table(f"{sample}/exportaciones.parquet").to_pylist()
    )
    assert (
        collect_sorted_rows(collections_from_csv(spark, sample, str(tmp_path)))
        == expected_patients
        != []
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        quarantine_df.filter(f"reason = 'malformed' AND {KEY} IS NULL").count()
        == malformed_count
        > 0
    )
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/collection_summary"), "coleccion"
    ) == sorted(zip(SCHEMA.collections))
    with pytest.raises(DataCheckError, match="is malformed"):
        build_cohort(spark, f"{tmp_path}/exports", strict=True)


def test_cohort_is_empty_when_collections_have_no_exports(spark, tmp_path):
    chunk = {
        "export_id": [1],
        "coleccion": ["generales"],
        "piece": pa.array([0], "int32"),
        "content": [f"{KEY}\nP1"],
    }
    pq.write_table(pa.table(chunk), tmp_path / "exportaciones.parquet")
    assert collections_from_csv(spark, str(tmp_path)).isEmpty()
