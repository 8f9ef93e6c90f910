from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tamiz.dictionary import SCHEMA
from tamiz.functions.sql import literal, quote
from tamiz.operators.cohort import merge_collections
from tamiz.session import run_concurrently, override_settings
from tamiz.sources import files, keyed_table
from tamiz.sources.exports import read_csv_export
from tamiz.sources.inputs import read_collections, read_deliveries
from tamiz.sources.keyed_table import KeyedTable
from tamiz.sources.landing import land_deliveries, read_landed
from tamiz.sources.score_store import ScoreStore
from tamiz.sources.tables import write_csv, write_json, write_parquet
from tamiz.sources.workspace import (
    ScratchScope,
    materialize_bucketed,
    checkpointed,
    materialize,
    get_shared_folder,
)
from tests.support import assert_same_table, physical_plan, collect_sorted_rows

# Synthetic strings that are easily corrupted by quoting or trimming.
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    None,
    "a,b",
    'a "b"',
    "a\nb",
    "a\r\nb",
    "a\\b\\",
    "#x",
    "NA",
    "${a}'`",
    "ñ",
]


@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_tables_round_trip_and_reject_overwrite(spark, tmp_path, write):
    rows = [
        (text, i, [0.1 + 0.2, 1e-300, None][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(rows, "text string, n int, x double")
    assert_same_table(write(df, f"{tmp_path}/table"), df, tolerance=0)
    with pytest.raises(AnalysisException, match="already exists"):
        write(df, f"{tmp_path}/table")


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    df = spark.range(1).selectExpr(
        *(
            f"{literal(text)} AS {quote(f'a`.{i}')}"
            for i, text in enumerate(EDGE_CASE_TEXTS)
        )
    )
    assert list(df.first()) == EDGE_CASE_TEXTS
    assert df.columns[0] == "a`.0"


def test_json_documents_round_trip_and_reject_overwrite(spark, tmp_path):
    document = {"texts": EDGE_CASE_TEXTS, "x": 0.1 + 0.2}
    files.write_json_document(spark, f"{tmp_path}/a/b.json", document)
    assert files.read_json_document(spark, f"{tmp_path}/a/b.json") == document
    with pytest.raises(FileExistsError):
        files.write_json_document(spark, f"{tmp_path}/a/b.json", {})


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_scratch_scope_deletes_intermediate_tables_and_keeps_result(spark):
    with ScratchScope(spark) as scratch:
        intermediate_dfs = [
            scratch.table(spark.range(3)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        result = scratch.result(intermediate_dfs[0].filter("id > 0"))
        intermediate_files = [
            path for df in intermediate_dfs for path in df.inputFiles()
        ]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert collect_sorted_rows(result) == [(1,), (2,)]


def test_checkpointed_deletes_only_its_own_checkpoint_on_error(spark):
    with checkpointed(spark.range(3)) as outer_df:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        initial_checkpoints = files.children(spark, checkpoint_dir)
        with pytest.raises(LookupError), checkpointed(spark.range(5)):
            (inner_checkpoint,) = set(files.children(spark, checkpoint_dir)) - set(
                initial_checkpoints
            )
            raise LookupError
        assert not files.exists(spark, f"{checkpoint_dir}/{inner_checkpoint}")
        assert collect_sorted_rows(outer_df) == [(0,), (1,), (2,)]


def test_join_does_not_shuffle_bucketed_table(spark):
    bucketed = materialize_bucketed(spark.range(100), "id")
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(95, 200).join(bucketed, "id")
        assert (physical_plan(joined).count("Exchange"), joined.count()) == (1, 5)


def test_overlapping_overrides_restore_original_setting(spark):
    first, second = (
        override_settings(spark, {"spark.tamiz.example": value}) for value in "ab"
    )
    first.__enter__(), second.__enter__(), first.__exit__(None, None, None)
    assert spark.conf.get("spark.tamiz.example") == "b"
    second.__exit__(None, None, None)
    assert spark.conf.get("spark.tamiz.example", None) is None


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_csv_export_strips_bom_and_header_whitespace(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeffid, x ,c\n1,2.5,"6377,03"\n2,NA,\n')
    export = read_csv_export(spark, f"{tmp_path}/a.csv")
    assert export.dtypes == [("id", "int"), ("x", "double"), ("c", "string")]
    assert collect_sorted_rows(export) == [(1, 2.5, "6377,03"), (2, None, None)]


def test_read_collections_supports_csv_exports(spark, tmp_path):
    (tmp_path / "05_GENERALES.csv").write_text(
        "\ufeffVive, paciente_id ,fumador,alcohol,actividad_fisica\r\n1,P1,0,1,Alta\r\nno,P2,0,1,Alta\r\n"
    )
    schema = SCHEMA.only("generales")
    patients = merge_collections(read_collections(spark, str(tmp_path), schema), schema)
    assert collect_sorted_rows(patients) == [("P1", 0, 1, "Alta", 1)]
    with pytest.raises(FileNotFoundError, match="bioquimicos"):
        read_collections(spark, str(tmp_path), SCHEMA)


def test_landed_deliveries_are_deduplicated_and_round_trip(spark, odd, tmp_path):
    landing_dir = tmp_path / "landing zone"
    deliveries = read_deliveries(spark, odd).drop("file_name").filter("content != ''")
    assert (
        land_deliveries(deliveries, str(landing_dir))
        == len(list(landing_dir.glob("*/*")))
        == deliveries.distinct().count()
    )
    assert_same_table(read_landed(spark, str(landing_dir)), deliveries.distinct())


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_UPSERTS", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, step int")
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for step, (start, end) in enumerate(
        [(0, 5), (3, 8), (2, 4), (7, 9), (0, 0), (1, 3)]
    ):
        table.upsert(spark.range(start, end).selectExpr("id", f"{step} AS step"))
        expected |= dict.fromkeys(range(start, end), step)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_score_store_overwrites_only_the_written_model(spark, tmp_path):
    def make_scores(*rows):
        return spark.createDataFrame(rows, "modelo string, split string, score double")

    store = ScoreStore(spark, str(tmp_path))
    store.write(
        make_scores(
            ("a", "val", 0.1), ("a", "test", 0.2), ("b", "val", 0.3), ("b", "test", 0.4)
        )
    )
    store.write(make_scores(("a", "test", 0.9)))
    assert collect_sorted_rows(store.read()) == [
        ("a", "test", 0.9),
        ("b", "test", 0.4),
        ("b", "val", 0.3),
    ]
    assert list(tmp_path.glob("v*/modelo=b/split=val/*.parquet"))
