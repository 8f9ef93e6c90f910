import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tamiz.dictionary import KEY, SCHEMA
from tamiz.errors import DataCheckError
from tamiz.operators.cohort import check_complete, report_join_integrity
from tamiz.plans import cohort, features
from tamiz.sources.tables import read_csv
from tests.odd_tables import make_valid_row, write_collection
from tests.support import assert_same_table, physical_plan, collect_sorted_rows


@pytest.fixture
def clean(tmp_path):
    for name in SCHEMA.collections:
        write_collection(
            tmp_path,
            name,
            [make_valid_row(random.Random(i), name, f"P{i}") for i in range(5)],
        )
    return str(tmp_path)


def test_cohort_plan_has_one_shuffle_and_no_join(spark, sample):
    plan = physical_plan(cohort.load_cohort(spark, sample))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_every_raw_row_is_written_to_cohort_or_quarantine(spark, odd, tmp_path):
    cohort_df = cohort.build_cohort(spark, odd, str(tmp_path))
    assert_same_table(
        read_csv(spark, f"{tmp_path}/cohort_csv", cohort_df.schema),
        cohort_df,
        tolerance=0,
    )

    cohort_keys = {key for (key,) in collect_sorted_rows(cohort_df, KEY)}
    keys_by_collection = {
        name: pq.read_table(f"{odd}/{name}.parquet")[KEY].to_pylist()
        for name in SCHEMA.collections
    }
    raw_rows = [
        (key, name) for name in keys_by_collection for key in keys_by_collection[name]
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert Counter(collect_sorted_rows(quarantine_df, KEY, "coleccion")) == Counter(
        row for row in raw_rows if row[0] not in cohort_keys
    )
    reasons = dict(collect_sorted_rows(quarantine_df, KEY, "reason"))
    assert reasons[None] == "no key"
    assert "economicos: conflict" in reasons["P5"]


def test_strict_mode_passes_on_clean_collections(spark, clean):
    assert cohort.build_cohort(spark, clean, strict=True).count() == 5
    assert cohort.join_integrity(spark, clean, strict=True).first().passed
    assert cohort.parse_costs(spark, clean, strict=True).count() == 5


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (cohort.build_cohort, "patients, but"),
        (cohort.join_integrity, "count_ok, key_ok, nulls_ok"),
        (cohort.parse_costs, "no decimal number"),
    ],
)
def test_strict_mode_raises_descriptive_errors(spark, odd, job, complaint):
    with pytest.raises(DataCheckError, match=complaint):
        job(spark, odd, strict=True)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("a", 1.0), ("a", 2.0)], "not unique"),
        ([("a", None)], "null"),
        ([("a", float("nan"))], "NaN"),
        ([(None, 1.0)], "null"),
    ],
)
def test_check_complete_rejects_duplicate_keys_and_missing_values(
    spark, rows, complaint
):
    with pytest.raises(DataCheckError, match=complaint):
        check_complete(spark.createDataFrame(rows, "id string, x double"), "id")


def test_row_count_overflow_fails_integrity_check_without_running_join(spark):
    skewed_df = spark.range(100_000).selectExpr("'same' AS id")
    report = report_join_integrity(dict.fromkeys("abcdef", skewed_df), "id").first()
    assert (report.joined_rows, report.joined_patients, report.passed) == (
        None,
        1,
        False,
    )
    assert (
        report_join_integrity(
            {**dict.fromkeys("abcde", skewed_df), "f": skewed_df.limit(0)}, "id"
        )
        .first()
        .joined_rows
        == 0
    )


def test_approx_distinct_counts_are_within_tolerance_and_constant_flag_is_exact(
    spark, odd
):
    report = cohort.approx_distinct_values(spark, odd).collect()
    assert len(report) == 43
    for row in report:
        values = pq.read_table(f"{odd}/{row.coleccion}.parquet")[
            row.variable
        ].drop_null()
        assert row.n_filled == len(values)
        assert row.n_distinct == pytest.approx(len(values.unique()), rel=0.03)
        assert row.is_constant == (len(values.unique()) == 1)
