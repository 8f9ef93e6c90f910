"""Readers for CSV exports of any size: a single file, or a folder of files that each have their own header.

Files are read as lines so that Spark can split large files across tasks. A record is malformed if it
has an unclosed quote or a different field count than its header; it is then not parsed into columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import cells, csv_text, sql
from tamiz.functions.sql import evaluate_once, literal, quote
from tamiz.operators.lookup import lookup_join
from tamiz.operators.shaping import derive, summarize

MALFORMED_COLUMN = "_malformed"


def read_records(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read all records into the given columns, keeping the raw text of malformed ones in `MALFORMED_COLUMN`.

    Supported types are int, double and string. A value is null if it cannot be parsed as its type or
    the file lacks the column. If a header has duplicate names, the first is used. Blank lines and
    repeated header lines are skipped.
    """
    lines = _read_lines(spark, path)
    positions = sql.array(
        f"int(array_position(names, {literal(name)})) - 1" for name in column_types
    )
    headers = _parse_headers(lines).selectExpr(
        "file", "header", "array_size(names) AS width", f"{positions} AS places"
    )
    records = lookup_join(
        lines.filter("text != ''"), headers, ["file"], "inner"
    ).filter("text != header")
    tokenized = derive(records, fields=evaluate_once(csv_text.fields("text")))
    field_exprs = {
        name: csv_text.null_if_missing(f"IF(sound, get(fields, places[{i}]), NULL)")
        for i, name in enumerate(column_types)
    }
    return derive(
        tokenized, sound="coalesce(array_size(fields) = width, false)"
    ).selectExpr(
        *(
            f"{cells.parse_csv_field(dtype, field_exprs[name])} AS {quote(name)}"
            for name, dtype in column_types.items()
        ),
        f"IF(sound, NULL, text) AS {MALFORMED_COLUMN}",
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Filter out malformed records and drop `MALFORMED_COLUMN`."""
    return records.filter(f"{MALFORMED_COLUMN} IS NULL").drop(MALFORMED_COLUMN)


def read_csv_export(
    spark: SparkSession, path: str, infer_types: bool = True
) -> DataFrame:
    """Read well-formed records with the union of all header columns, as strings or the narrowest inferred type."""
    header_columns = _parse_headers(_read_lines(spark, path)).selectExpr(
        "file", "posexplode(names) AS (place, name)"
    )
    ordered_columns = summarize(
        header_columns, ["name"], first="min(struct(file, place))"
    ).orderBy("first")
    names = [row.name for row in ordered_columns.collect()]
    raw_df = filter_well_formed(
        read_records(spark, path, dict.fromkeys(names, "string"))
    )
    if not (infer_types and names):
        return raw_df

    def build_type_check(dtype: str, name: str) -> str:
        return f"WHEN count({cells.parse_csv_field(dtype, quote(name))}) = count({quote(name)}) THEN '{dtype}'"

    inferred_types = raw_df.selectExpr(
        *(
            f"CASE {build_type_check('int', n)} {build_type_check('double', n)} ELSE 'string' END"
            for n in names
        )
    )
    column_types = zip(names, inferred_types.first(), strict=True)
    return raw_df.selectExpr(
        *(
            f"{cells.parse_csv_field(dtype, quote(name))} AS {quote(name)}"
            for name, dtype in column_types
        )
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Spark's text reader already strips the byte order mark.
    text_expr = (
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS text"
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        text_expr,
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    first_split = derive(
        lines.filter("split_start = 0"), number="monotonically_increasing_id()"
    )
    headers = summarize(first_split, ["file"], header="min_by(text, number)")
    return derive(headers, names=evaluate_once(csv_text.parse_header("header")))
