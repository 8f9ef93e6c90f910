"""Split and encode the feature table into model-ready train, validation and test sets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from tamiz.dictionary import KEY, LABEL, SCHEMA, FEATURE_SPEC
from tamiz.functions.sql import literal
from tamiz.models.dataset import Dataset
from tamiz.operators import encoding, split
from tamiz.operators.encoding import Preprocessor
from tamiz.operators.features import add_flag_counts
from tamiz.operators.shaping import derive, union_by_name
from tamiz.plans.deliveries import load_delivered_cohort
from tamiz.plans.features import load_features
from tamiz.schema import FeatureSpec
from tamiz.session import run_concurrently, override_settings
from tamiz.sources import files
from tamiz.sources.inputs import read_collections
from tamiz.sources.tables import write_csv, write_json, write_parquet
from tamiz.sources.workspace import materialize, resolve_output_folder

TRAIN_CONDITION = "split = 'train'"
_WEIGHTS_SCHEMA = "label int, n bigint, weight double, positive_weight double"
# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that when encoding all predictors.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class EncodedSplits:
    """The encoded rows of all splits, with the fitted preprocessor and class weights."""

    rows: DataFrame
    preprocessor: Preprocessor
    weights: list[Row]

    @classmethod
    def fit(
        cls, split_df: DataFrame, spec: FeatureSpec = FEATURE_SPEC
    ) -> EncodedSplits:
        """Fit the preprocessor and class weights on the train split, then encode all splits."""
        train_df = split_df.filter(TRAIN_CONDITION)
        preprocessor, weights = run_concurrently(
            split_df.sparkSession,
            [
                lambda: Preprocessor.fit(train_df, spec),
                split.class_weights(train_df, LABEL).collect,
            ],
        )
        when_clauses = " ".join(
            f"WHEN {LABEL} = {row.label} THEN {literal(row.weight)}" for row in weights
        )
        weighted_df = derive(
            split_df,
            label=LABEL,
            weight=f"CASE WHEN NOT {TRAIN_CONDITION} THEN double(NULL) {when_clauses} END",
        )
        return cls(
            preprocessor.transform(weighted_df, KEY, "split", "label", "weight"),
            preprocessor,
            weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EncodedSplits:
        """Load the splits, preprocessor and class weights written by `write_splits`."""
        weights = spark.read.json(f"{folder}/class_weights", _WEIGHTS_SCHEMA).collect()
        preprocessor = Preprocessor.load(spark, f"{folder}/preprocessor.json")
        return cls(spark.read.parquet(f"{folder}/splits"), preprocessor, weights)

    def dataset(self) -> Dataset:
        """Return the rows as a model-ready `Dataset`. Fails if the train split is missing a class."""
        class_counts = {row.label: row.n for row in self.weights}
        rows = self.rows.selectExpr(
            KEY,
            "split",
            "label",
            "weight",
            f"{self.preprocessor.feature_array()} AS features",
        )
        return Dataset(
            rows,
            KEY,
            self.preprocessor.feature_names,
            class_counts.get(0, 0),
            class_counts.get(1, 0),
        )


def load_split_assignments(
    spark: SparkSession, data_dir: str, *predictors: str
) -> DataFrame:
    """Return each patient's key, label, given predictors and `split`; the input is materialized for cheap rescans."""
    patients = materialize(
        load_features(spark, data_dir).select(KEY, LABEL, *predictors)
    )
    return split.stratified_split(patients, KEY, LABEL)


def load_encoded(spark: SparkSession, data_dir: str) -> EncodedSplits:
    """Split, encode and materialize the feature table for downstream reuse, without publishing any outputs."""
    encoded = EncodedSplits.fit(
        load_split_assignments(spark, data_dir, *FEATURE_SPEC.predictors)
    )
    with override_settings(spark, _CODEGEN_SETTINGS):
        return replace(encoded, rows=materialize(encoded.rows))


def preprocess_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the patients, fit scaling and encoding on train only, and write all three splits."""
    split_df = load_split_assignments(spark, data_dir, *FEATURE_SPEC.predictors)
    return write_splits(
        split_df, FEATURE_SPEC, resolve_output_folder(spark, output_dir, "splits")
    )


def write_splits(split_df: DataFrame, spec: FeatureSpec, folder: str) -> DataFrame:
    """Encode a feature table with split assignments, validate its scaling and return the stored table.

    Writes `splits`, `feature_names.json`, `preprocessor.json`, `class_weights` and `split_summary`.
    """
    spark = split_df.sparkSession
    encoded = EncodedSplits.fit(split_df, spec)
    with override_settings(spark, _CODEGEN_SETTINGS):
        stored_df, *_ = run_concurrently(
            spark,
            [
                lambda: write_parquet(
                    encoded.rows, f"{folder}/splits", partition_by=["split"]
                ),
                lambda: encoding.check_centred(
                    encoded.rows.filter(TRAIN_CONDITION), spec.continuous
                ),
                lambda: write_json(
                    split.class_weights(split_df.filter(TRAIN_CONDITION), LABEL),
                    f"{folder}/class_weights",
                ),
                lambda: write_csv(
                    split.split_summary(split_df, LABEL), f"{folder}/split_summary"
                ),
            ],
        )
    encoded.preprocessor.save(spark, f"{folder}/preprocessor.json")
    files.write_json_document(
        spark, f"{folder}/feature_names.json", encoded.preprocessor.feature_names
    )
    return stored_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients deterministically to train, val and test (64/16/20), with exact class proportions."""
    return load_split_assignments(spark, data_dir)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and diagnosis rate of each split."""
    return split.split_summary(load_split_assignments(spark, data_dir), LABEL)


def class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the training weights that balance the two classes. Writes `class_weights` as JSON."""
    weights = split.class_weights(
        load_split_assignments(spark, data_dir).filter(TRAIN_CONDITION), LABEL
    )
    return write_json(
        weights, f"{resolve_output_folder(spark, output_dir, 'weights')}/class_weights"
    )


def scaler_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the standard scaler on train and report how well it centres val and test.

    Fails if the scaled train split is not centred. Writes the pooled moments to `scaling_check.json`.
    """
    folder = resolve_output_folder(spark, output_dir, "scaler")
    split_df = load_split_assignments(spark, data_dir, *FEATURE_SPEC.continuous)
    parameters = write_parquet(
        encoding.scaler_parameters(split_df, FEATURE_SPEC.continuous),
        f"{folder}/scaler_parameters",
    )
    scales = {row.variable: (row.center, row.spread) for row in parameters.collect()}
    pooled_moments = encoding.check_centred(
        encoding.scale(split_df.filter(TRAIN_CONDITION), scales),
        FEATURE_SPEC.continuous,
    )
    files.write_json_document(
        spark, f"{folder}/scaling_check.json", pooled_moments.asDict()
    )
    return parameters.withColumnRenamed("variable", "feature")


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and standard deviation pooled over all scaled train values, which should be 0 and 1."""
    train_df = load_split_assignments(spark, data_dir, *FEATURE_SPEC.continuous).filter(
        TRAIN_CONDITION
    )
    return encoding.pooled_moments(
        encoding.scale(
            train_df, encoding.fit_scales(train_df, FEATURE_SPEC.continuous)
        ),
        FEATURE_SPEC.continuous,
    )


def scaling_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the continuous predictors on train, before and after scaling."""
    return encoding.scaling_histograms(
        load_split_assignments(spark, data_dir, *FEATURE_SPEC.continuous).filter(
            TRAIN_CONDITION
        ),
        FEATURE_SPEC.continuous,
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the raw ordinal columns by their declared level order, reporting undeclared values."""
    return union_by_name(
        encoding.ordinal_codes(table, levels, KEY, strict)
        for table in read_collections(
            spark, data_dir, SCHEMA.only("generales", "sociodemograficos")
        ).values()
        if (
            levels := {
                name: FEATURE_SPEC.ordinal[name]
                for name in table.columns
                if name in FEATURE_SPEC.ordinal
            }
        )
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the nominal columns as named indicators fitted on train, dropping the first level of each."""
    return encoding.one_hot_slots(
        load_split_assignments(spark, data_dir, *FEATURE_SPEC.nominal),
        FEATURE_SPEC.nominal,
        KEY,
    )


def encode_delivered_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode newly delivered patients with a preprocessor fitted on the train split. Writes `preprocessor.json`."""
    path = (
        f"{resolve_output_folder(spark, output_dir, 'preprocessor')}/preprocessor.json"
    )
    Preprocessor.fit(
        load_split_assignments(spark, data_dir, *FEATURE_SPEC.predictors).filter(
            TRAIN_CONDITION
        ),
        FEATURE_SPEC,
    ).save(spark, path)
    delivered_df = add_flag_counts(
        load_delivered_cohort(spark, data_dir), FEATURE_SPEC.derived
    )
    return Preprocessor.load(spark, path).transform(delivered_df, KEY)
