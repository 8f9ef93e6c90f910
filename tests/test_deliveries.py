"""All files in this module are synthetic test data; some are intentionally malformed."""

import csv
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.dictionary import KEY, LAB_COLUMNS, SCHEMA
from tamiz.functions import csv_text
from tamiz.operators.deliveries import bad_records, parse_records
from tamiz.plans import deliveries
from tamiz.sources.inputs import read_deliveries
from tests.odd_tables import make_valid_row, write_collection, write_deliveries
from tests.support import (
    assert_same_table,
    get_modification_times,
    collect_sorted_rows,
    run_reference_sql,
)


def make_lab_csv(*records: tuple[str, str]) -> str:
    return "\n".join(
        [
            ",".join([KEY, *LAB_COLUMNS]),
            *(",".join([key, *[value] * len(LAB_COLUMNS)]) for key, value in records),
        ]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"a ñ\\\r ', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_field_parsing_round_trips_csv_writer_output(spark, records):
    lines = []
    for i, record in enumerate(records):
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(record)
        lines.append((i, buffer.getvalue()))
    parsed_df = spark.createDataFrame(lines, "n int, line string").selectExpr(
        "n", csv_text.fields("line")
    )
    assert [fields for _, fields in collect_sorted_rows(parsed_df)] == records


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'said "later", ' * 50_000
    line_df = spark.createDataFrame(
        [('x,"' + long_value.replace('"', '""') + '"',)], "line string"
    )
    assert line_df.selectExpr(csv_text.fields("line")).first()[0] == ["x", long_value]


def test_classifies_records_as_good_malformed_or_invalid(spark, tmp_path):
    status_by_record = {
        'P1, 01 ,1,"Alta",1,ignored': "good",
        'P"2,0,1,Baja,0,': "good",
        "P3,0,1,Baja,0": "malformed",
        'P4,0,1,"Baja,0,x': "malformed",
        " ": "malformed",
        '"NA",0,1,Baja,0,x': "invalid",
        "P5,0,1,Baja ,0,x": "invalid",
        "P6,1.0,1,Baja,0,x": "invalid",
        "P7,2,1,Baja,0,x": "invalid",
    }
    content = "\r\n".join(
        [
            "\ufeff Paciente_ID ,fumador,alcohol,actividad_fisica,vive,vive",
            "",
            *status_by_record,
        ]
    )
    write_deliveries(tmp_path, [(1, "generales", 0, content)])
    parsed_df = parse_records(read_deliveries(spark, str(tmp_path)), SCHEMA).filter(
        "status IS NOT NULL"
    )
    assert collect_sorted_rows(parsed_df, "line", "status") == list(
        enumerate(status_by_record.values(), 3)
    )
    expected_bad_records = {
        text: status for text, status in status_by_record.items() if status != "good"
    }
    assert (
        dict(collect_sorted_rows(bad_records(parsed_df), "text", "reason"))
        == expected_bad_records
    )


def test_ingest_writes_every_record_to_typed_table_or_quarantine(spark, odd, tmp_path):
    summary = deliveries.ingest_csv_files(spark, odd, str(tmp_path)).collect()
    for name in SCHEMA.collections:
        good_count = sum(file.good for file in summary if file.coleccion == name)
        assert spark.read.parquet(f"{tmp_path}/tables/{name}").count() == good_count
    assert (
        dict(spark.read.parquet(f"{tmp_path}/tables/economicos").dtypes)["coste_total"]
        == "double"
    )
    counts_by_reason = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count()
        )
    )
    assert counts_by_reason == {
        reason: sum(f[reason] for f in summary) for reason in ("malformed", "invalid")
    }


def test_reports_patients_with_missing_collections(spark, odd, tmp_path):
    deliveries.cohort_from_files(spark, odd, str(tmp_path))
    patients = run_reference_sql("stream_cohort_assembly", odd).to_pylist()
    incomplete_patients = [
        (row[KEY], row["missing"]) for row in patients if row["missing"]
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/incomplete_patients")
    ) == sorted(incomplete_patients)


def test_lab_upsert_ignores_stale_late_arriving_files_and_invalid_newer_files(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    existing_rows = [
        make_valid_row(random.Random(1), "bioquimicos", key) for key in ("P1", "P2")
    ]
    write_collection(tmp_path, "bioquimicos", existing_rows)
    latest_valid_file = (
        1,
        "bioquimicos",
        9,
        make_lab_csv(("P1", "4"), ("P1", "5"), ("P3", "6")),
    )
    write_deliveries(tmp_path, [latest_valid_file])
    first_upsert_df = deliveries.upsert_lab_results(spark, data_dir, output_dir)
    expected = [
        ("P1", 5.0, 1, "updated"),
        ("P2", existing_rows[1][1], None, "kept"),
        ("P3", 6.0, 1, "inserted"),
    ]
    assert (
        collect_sorted_rows(first_upsert_df, KEY, "glucosa", "file_id", "action")
        == expected
    )

    late_files = [
        (2, "bioquimicos", 8, make_lab_csv(("P1", "7"), ("P3", "7"))),
        (3, "bioquimicos", 10, make_lab_csv(("P1", "high"))),
    ]
    write_deliveries(tmp_path, late_files)
    assert_same_table(
        deliveries.upsert_lab_results(spark, data_dir, output_dir), first_upsert_df
    )


def test_refresh_cohort_is_idempotent(spark, odd, tmp_path):
    changes_df = deliveries.refresh_cohort(spark, odd, str(tmp_path))
    assert {row.change for row in changes_df.collect()} == {"added", "changed"}
    mtimes_before = get_modification_times(tmp_path)
    assert deliveries.refresh_cohort(spark, odd, str(tmp_path)).isEmpty()
    assert get_modification_times(tmp_path) == mtimes_before
