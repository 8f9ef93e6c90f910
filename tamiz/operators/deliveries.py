"""Parse delivered CSV files into typed, validated records.

A delivery is a row with `file_id`, `coleccion`, `exported_at` and the file's `content`. Rows with
the same `file_id` are duplicates.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from tamiz.functions import cells, csv_text, sql
from tamiz.functions.sql import evaluate_once, literal, quote
from tamiz.operators.cohort import flatten_complete_patients
from tamiz.operators.shaping import derive, summarize
from tamiz.operators.sizing import repartition_evenly, spread
from tamiz.schema import CohortSchema

FILE_COLUMNS = ("file_id", "coleccion", "exported_at")
# Sort key for records of the same patient and collection; the greatest is the latest.
RECORD_ORDER = ("exported_at", "file_id", "line")
STATUSES = ("good", "malformed", "invalid")

CHUNK_LINES = 2_000


def parse_records(deliveries_df: DataFrame, schema: CohortSchema) -> DataFrame:
    """Parse each file using its own header and its collection's schema.

    Returns the file metadata columns, `line`, the raw `text` of bad records, `status`, the key, and
    one struct per collection, populated only for the file's collection. A record is malformed if it
    has an unclosed quote or its field count differs from the header's, invalid if a value is missing
    or fails validation, and good otherwise. Each file also yields one row with a null status, so
    that files without records can still be counted.
    """
    struct_exprs, validity_checks = [], {}
    for name, fields in schema.collections.items():
        slot_cols = {
            field: f"{field.raw_type}_{slot}" for slot, field in enumerate(fields, 1)
        }
        record = sql.struct({field.name: column for field, column in slot_cols.items()})
        struct_exprs.append(
            f"IF(coleccion = {literal(name)}, {record}, NULL) AS {quote(name)}"
        )
        validity_checks[name] = sql.all_of(
            cells.is_valid(field, column) for field, column in slot_cols.items()
        )
    status = f"""CASE
        WHEN line = 1 THEN NULL
        WHEN NOT well_formed THEN 'malformed'
        WHEN string_0 IS NOT NULL AND {sql.case_when("coleccion", validity_checks)} THEN 'good'
        ELSE 'invalid'
    END"""
    validated_df = derive(
        _parse_typed_slots(deliveries_df, schema), status=evaluate_once(status)
    )
    text = "IF(status != 'good', text, NULL) AS text"
    return validated_df.selectExpr(
        *FILE_COLUMNS,
        "line",
        text,
        "status",
        f"string_0 AS {quote(schema.key)}",
        *struct_exprs,
    )


def good_records(
    records_df: DataFrame, schema: CohortSchema, collection: str
) -> DataFrame:
    """Return one collection's good records as a flat, typed table with the `RECORD_ORDER` lineage columns."""
    good_df = records_df.filter(
        f"status = 'good' AND coleccion = {literal(collection)}"
    )
    return flatten_complete_patients(good_df, schema.only(collection), *RECORD_ORDER)


def bad_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file, line number, raw text and rejection reason."""
    return records_df.filter("status != 'good'").selectExpr(
        *FILE_COLUMNS, "line", "text", "status AS reason"
    )


def record_tables(records_df: DataFrame, schema: CohortSchema) -> dict[str, DataFrame]:
    """Route good records to `tables/<collection>` and bad records to `quarantine`."""
    typed_tables = {
        f"tables/{name}": good_records(records_df, schema, name)
        for name in schema.collections
    }
    return {**typed_tables, "quarantine": bad_records(records_df)}


def summarise_files(records_df: DataFrame, key: str) -> DataFrame:
    """Count each file's records by status, and the distinct patients among its good records."""
    return summarize(
        records_df,
        ["file_id", "coleccion"],
        records="count(status)",
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
        patients=f"count(DISTINCT IF(status = 'good', {quote(key)}, NULL))",
    )


def get_latest_records(records_df: DataFrame, schema: CohortSchema) -> DataFrame:
    """Return each patient's latest good record per collection as a struct, and the latest export time as `as_of`.

    This is a plain aggregation, so it also works on streams and is unaffected by row order or duplicates.
    """
    aggregates = {
        name: f"max_by({quote(name)}, IF(coleccion = {literal(name)}, struct({sql.names(RECORD_ORDER)}), NULL))"
        for name in schema.collections
    }
    return summarize(
        records_df.filter("status = 'good'"),
        [schema.key],
        **aggregates,
        as_of="max(exported_at)",
    )


def missing_collections(schema: CohortSchema) -> str:
    """Build a SQL expression for the sorted, comma-separated names of the collections whose column is null."""
    missing_names = (
        f"IF({quote(name)} IS NULL, {literal(name)}, NULL)"
        for name in sorted(schema.collections)
    )
    return f"concat_ws(',', {', '.join(missing_names)})"


def infer_types(deliveries_df: DataFrame) -> DataFrame:
    """Return the name, narrowest inferred type, and non-null and null counts of each column in each file."""
    well_formed_df = _explode_chunk_lines(
        _split_files_into_chunks(deliveries_df)
    ).filter("well_formed")
    values_df = well_formed_df.selectExpr(
        "file_id", "line", "header", "posexplode(fields) AS (position, text)"
    ).selectExpr(
        "file_id",
        "position + 1 AS ordinal",
        "header[position] AS name",
        "line > 1 AS is_record",
        f"IF(line > 1, {csv_text.null_if_missing('text')}, NULL) AS text",
    )
    type_rank = f"""CASE
        WHEN text IS NULL THEN 0
        WHEN {cells.matches("text", cells.INT_PATTERN)} THEN 1
        WHEN {cells.matches("text", cells.DOUBLE_PATTERN)} THEN 2
        ELSE 3
    END"""
    return summarize(
        values_df,
        ["file_id", "ordinal", "name"],
        inferred=f"array('empty', 'int', 'double', 'string')[max({type_rank})]",
        n_filled="count(text)",
        n_null="count_if(is_record AND text IS NULL)",
    )


def _split_files_into_chunks(deliveries_df: DataFrame) -> DataFrame:
    """Split each file into numbered chunks of lines, each with the file's `header`.

    The chunks are repartitioned so that a large file is parsed by many tasks. In batch mode the same
    shuffle also deduplicates files; in streaming mode duplicates are kept and repartitioned with the rest.
    """
    normalised_df = derive(
        deliveries_df,
        text=evaluate_once(csv_text.normalise_text("nullif(content, '')")),
    )
    chunks_df = derive(
        normalised_df, header=r"substring_index(text, '\n', 1)"
    ).selectExpr(
        *FILE_COLUMNS,
        "header",
        f"posexplode_outer({csv_text.split_into_chunks('text', CHUNK_LINES)}) AS (chunk, body)",
    )
    if chunks_df.isStreaming:
        chunks_df = repartition_evenly(chunks_df)
    else:
        chunks_df = spread(chunks_df, "file_id", "chunk").distinct()
    return derive(chunks_df, header=evaluate_once(csv_text.parse_header("header")))


def _explode_chunk_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into non-empty lines with their `fields`. Line 1, the header, is kept even for an empty file."""
    lines_df = chunks_df.selectExpr(
        "*", "posexplode_outer(split(body, '\\n', -1)) AS (offset, text)"
    )
    numbered_df = derive(
        lines_df, line=f"coalesce(chunk * {CHUNK_LINES} + offset, 0) + 1"
    ).filter("line = 1 OR text != ''")
    parsed_df = derive(numbered_df, fields=evaluate_once(csv_text.fields("text")))
    return derive(
        parsed_df,
        well_formed="coalesce(array_size(fields) = array_size(header), false)",
    )


def _parse_typed_slots(deliveries_df: DataFrame, schema: CohortSchema) -> DataFrame:
    """Parse the n-th schema field of each line into `string_<n>` and, if it is numeric, also into `<type>_<n>`.

    All collections share these positional columns (slots), which keeps the generated code small.
    """
    keyed_fields = {name: schema.keyed_fields(name) for name in schema.collections}
    expected_names = {
        name: sql.array(literal(field.name) for field in fields)
        for name, fields in keyed_fields.items()
    }
    positions = f"transform({sql.case_when('coleccion', expected_names)}, name -> int(array_position(header, name)) - 1)"
    lines_df = _explode_chunk_lines(
        derive(
            _split_files_into_chunks(deliveries_df), positions=evaluate_once(positions)
        )
    )

    string_exprs = {}
    collections_by_slot = defaultdict(list)
    for name, fields in keyed_fields.items():
        for slot, field in enumerate(fields):
            string_exprs[f"string_{slot}"] = csv_text.null_if_missing(
                f"get(fields, get(positions, {slot}))"
            )
            collections_by_slot[field.raw_type, slot].append(name)
    numeric_exprs = {
        f"{dtype}_{slot}": f"IF(coleccion IN ({sql.literals(names)}), {cells.parse_csv_field(dtype, f'string_{slot}')}, NULL)"
        for (dtype, slot), names in collections_by_slot.items()
        if dtype != "string"
    }
    return derive(derive(lines_df, **string_exprs), **numeric_exprs)
