"""Landing folders, which store each delivery or export as its original CSV file."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.sql import literal
from tamiz.sources import files

_LANDING_PATH_PATTERN = literal(r"([^/]+)/(-?[0-9]+)_(-?[0-9]+)\.csv\z")


def land_deliveries(deliveries: DataFrame, folder: str) -> int:
    """Write each distinct delivery to a new folder as a UTF-8 file and return the file count.

    The layout is `<coleccion>/<file_id>_<export time in microseconds>.csv`. Null or empty content
    is written as a single newline, since Spark's readers skip zero-byte files.
    """
    files_df = deliveries.selectExpr(
        "coleccion AS folder",
        "concat(file_id, '_', unix_micros(exported_at), '.csv') AS name",
        "binary(IF(content != '', content, '\\n')) AS content",
    )
    return _write_to_landing(files_df.distinct(), folder)


def land_exports(chunks: DataFrame, folder: str) -> int:
    """Concatenate each export's distinct chunks into `<coleccion>.csv/<export_id>.csv` and return the file count.

    A file's chunks are streamed in order through a single task, so no file has to fit in memory.
    """
    path_exprs = (
        "concat(coleccion, '.csv') AS folder",
        "concat(export_id, '.csv') AS name",
    )
    file_chunks = chunks.distinct().selectExpr(
        *path_exprs, "binary(content) AS content", "piece"
    )
    sorted_chunks = file_chunks.repartition("folder", "name").sortWithinPartitions(
        "folder", "name", "piece"
    )
    return _write_to_landing(sorted_chunks.drop("piece"), folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed files as deliveries with columns `file_id`, `coleccion`, `exported_at` and `content`."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.selectExpr(
        f"bigint(regexp_extract(path, {_LANDING_PATH_PATTERN}, 2)) AS file_id",
        f"regexp_extract(path, {_LANDING_PATH_PATTERN}, 1) AS coleccion",
        f"timestamp_micros(bigint(regexp_extract(path, {_LANDING_PATH_PATTERN}, 3))) AS exported_at",
        "string(content) AS content",
    )


def _write_to_landing(chunks: DataFrame, folder: str) -> int:
    """Write files directly from the tasks, because Spark's writers impose their own file names and line endings."""
    spark = chunks.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = files.qualify_path(spark, folder).replace("s3a://", "s3://", 1)
    return (
        chunks.mapInArrow(partial(_write_files, uri), "landed bigint")
        .agg(F.sum("landed"))
        .first()[0]
        or 0
    )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    file_count = 0
    for (folder, name), chunks in groupby(rows, lambda row: row[:2]):
        fs.create_dir(f"{root}/{folder}")
        # Write to a hidden temp file and rename it, so a failed or retried task never exposes a partial file.
        temp_path = f"{root}/{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for *_, content in chunks:
                stream.write(content.as_buffer())
        fs.move(temp_path, f"{root}/{folder}/{name}")
        file_count += 1
    yield pa.record_batch({"landed": [file_count]})
