import hashlib
import math

import pytest
from pyspark.errors import SparkRuntimeException

from tamiz.errors import DataCheckError
from tamiz.operators import encoding, split
from tamiz.operators.encoding import Preprocessor
from tamiz.plans import preprocessing
from tamiz.plans.preprocessing import EncodedSplits
from tamiz.schema import FeatureSpec
from tamiz.sources import files
from tamiz.sources.tables import read_csv
from tests.support import assert_same_table, physical_plan, collect_sorted_rows

SPEC = FeatureSpec(
    "id",
    "y",
    continuous=("x", "same"),
    ordinal={"size": ("S", "M", "L")},
    nominal=("town",),
)
INPUT_SCHEMA = "id int, x double, same double, size string, town string"


@pytest.fixture
def fitted(spark):
    train = [(1, 1.0, 0.1, "S", "b"), (2, 2.0, 0.1, "S", "a"), (3, 3.0, 0.1, "M", "c")]
    return Preprocessor.fit(spark.createDataFrame(train, INPUT_SCHEMA), SPEC)


def test_holdout_quotas_round_size_up_and_positives_half_up():
    fractions = list(split.STUDY_HOLDOUTS.values())
    assert split.holdout_quotas(40_357, 9_644, fractions) == [
        (8_072, 1_929),
        (6_457, 1_543),
    ]
    assert split.holdout_quotas(1, 1, fractions) == [(0, 1), (1, 0)]
    assert split.holdout_quotas(0, 0, fractions) == [(0, 0), (0, 0)]


@pytest.mark.parametrize("listed_rows", [4_096, 1])
def test_stratified_split_holds_out_lowest_hashes_per_class_without_shuffle(
    spark, monkeypatch, listed_rows
):
    monkeypatch.setattr(split, "_LISTED_ROWS", listed_rows)
    split_df = split.stratified_split(
        spark.range(50_001).selectExpr("id", "int(id < 9644) AS y"), "id", "y"
    )
    split_by_id = dict(collect_sorted_rows(split_df, "id", "split"))
    for ids, (n_test, n_val) in (
        (range(9_644), (1_929, 1_543)),
        (range(9_644, 50_001), (8_072, 6_457)),
    ):
        sorted_ids = sorted(
            ids, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
        )
        expected = (
            ["test"] * n_test
            + ["val"] * n_val
            + ["train"] * (len(ids) - n_test - n_val)
        )
        assert [split_by_id[key] for key in sorted_ids] == expected
    assert "Exchange" not in physical_plan(split_df)


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (1, ["test"]), (3, ["test", "train", "val"])]
)
def test_stratified_split_handles_tiny_single_class_tables(spark, rows, expected):
    split_df = split.stratified_split(
        spark.range(rows).selectExpr("id", "0 AS y"), "id", "y"
    )
    assert [name for (name,) in collect_sorted_rows(split_df, "split")] == expected


def test_class_weights_balance_the_classes(spark):
    weights = split.class_weights(spark.range(10).selectExpr("int(id < 2) AS y"), "y")
    assert collect_sorted_rows(weights) == [(0, 8, 0.625, 4.0), (1, 2, 2.5, 4.0)]


def test_reloaded_preprocessor_encodes_new_rows_with_fitted_parameters(
    spark, tmp_path, fitted
):
    fitted.save(spark, f"{tmp_path}/preprocessor.json")
    reloaded = Preprocessor.load(spark, f"{tmp_path}/preprocessor.json")
    assert reloaded == fitted
    assert reloaded.feature_names == ["x", "same", "size", "town_b", "town_c"]
    new_df = spark.createDataFrame(
        [(1, 3.0, 0.1, "L", "c"), (2, 2.0, 2.1, "S", "a"), (3, 2.0, 0.1, "M", "new")],
        INPUT_SCHEMA,
    )
    assert collect_sorted_rows(reloaded.transform(new_df, "id")) == [
        (1, pytest.approx(math.sqrt(1.5)), 0.0, 2, [0, 1]),
        (2, 0.0, 2.0, 0, [0, 0]),
        (3, 0.0, 0.0, 1, [0, 0]),
    ]


def test_unknown_ordinal_level_raises_descriptive_error(spark, odd, fitted):
    with pytest.raises(SparkRuntimeException, match="unknown level of size: XL"):
        fitted.transform(
            spark.createDataFrame([(1, 1.0, 1.0, "XL", "a")], INPUT_SCHEMA)
        ).collect()
    with pytest.raises(DataCheckError, match="unknown level of (actividad|nivel)_"):
        preprocessing.ordinal_encode(spark, odd, strict=True)


def test_check_centred_rejects_nonzero_mean(spark):
    with pytest.raises(DataCheckError, match="mean 1.0"):
        encoding.check_centred(spark.range(3), ["id"])


def test_last_histogram_bin_includes_upper_edge(spark):
    histogram = encoding.scaling_histograms(spark.range(0, 11, 5), ["id"], bins=2)
    assert collect_sorted_rows(histogram, "bin", "n", "mid") == [
        (0, 1, 2.5),
        (1, 2, 7.5),
    ]


def test_encoded_splits_round_trip_with_metadata(spark, odd, tmp_path):
    written = preprocessing.preprocess_splits(spark, odd, str(tmp_path))
    loaded = EncodedSplits.load(spark, str(tmp_path))
    assert_same_table(loaded.rows.select(written.columns), written, tolerance=0)
    dataset = loaded.dataset()
    assert (
        files.read_json_document(spark, f"{tmp_path}/feature_names.json")
        == dataset.feature_names
    )
    assert len(dataset.rows.first().features) == len(dataset.feature_names)
    assert dict(
        collect_sorted_rows(read_csv(spark, f"{tmp_path}/split_summary"), "split", "n")
    )["train"] == str(dataset.train_size)


def test_load_encoded_materializes_split_and_encoding(spark, odd):
    encoded = preprocessing.load_encoded(spark, odd)
    plan = physical_plan(encoded.dataset().train)
    assert "md5" not in plan and "array_position" not in plan
    assert_same_table(encoded.rows, preprocessing.preprocess_splits(spark, odd))


def test_codegen_method_size_is_capped_at_jit_limit_while_writing_splits(
    spark, odd, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_write = preprocessing.write_parquet

    def spy_write(*args, **kwargs):
        observed_limits.append(spark.conf.get(conf_key))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(preprocessing, "write_parquet", spy_write)
    original_limit = spark.conf.get(conf_key)
    preprocessing.preprocess_splits(spark, odd)
    assert (observed_limits, spark.conf.get(conf_key)) == (["8000"], original_limit)
