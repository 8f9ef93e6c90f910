"""Validating keyed collections and merging them into one complete row per patient.

The collections are never joined. They are stacked, each in a struct column of its own, and grouped
by key once. That is one shuffle for any number of collections, and a key with millions of rows
shrinks to one row per task before it, where a join would multiply them.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tamiz.errors import DataCheckError
from tamiz.functions import cells, sql
from tamiz.functions.sql import literal, quote
from tamiz.operators.lookup import lookup_join
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.schema import CohortSchema

type Collections = Mapping[str, DataFrame]


def group_collections_by_key(
    collections: Collections, schema: CohortSchema
) -> DataFrame:
    """One row per non-null key, with two columns for each collection.

    `<name>_fault` is missing, conflict (rows that differ) or invalid. If it is null, the key has one
    distinct, valid row there, and `<name>` holds that row as a struct.
    """
    aggregates = {}
    for name, fields in schema.collections.items():
        row = quote(name)
        only_row = sql.struct(
            {field.name: f"min({row}).{quote(field.name)}" for field in fields}
        )
        fault = f"""CASE
            WHEN min({row}) IS NULL THEN 'missing'
            WHEN min({row}) != max({row}) THEN 'conflict'
            WHEN NOT min({row})._valid THEN 'invalid'
        END"""
        aggregates |= {
            name: f"IF({fault} IS NULL, {only_row}, NULL)",
            f"{name}_fault": fault,
        }
    return summarize(
        _drop_null_keys(_union_collections(collections, schema), schema.key),
        [schema.key],
        **aggregates,
    )


def flatten_complete_patients(
    accepted: DataFrame, schema: CohortSchema, *keep: str
) -> DataFrame:
    """Flatten the rows that have a struct for every collection; decimal text becomes a number."""
    values = (
        f"{cells.clean_value(field, f'{quote(name)}.{quote(field.name)}')} AS {quote(field.name)}"
        for name, fields in schema.collections.items()
        for field in fields
    )
    complete = accepted.filter(
        sql.all_of(f"{quote(name)} IS NOT NULL" for name in schema.collections)
    )
    return complete.selectExpr(quote(schema.key), *values, *map(quote, keep))


def merge_collections(collections: Collections, schema: CohortSchema) -> DataFrame:
    """The cohort: patients with exactly one distinct row, all cells valid, in each collection."""
    return flatten_complete_patients(
        group_collections_by_key(collections, schema), schema
    )


def drop_conflicting_keys(frame: DataFrame, key: str) -> DataFrame:
    """One row for each non-null key whose rows are all identical, valid or not."""
    row = f"struct({sql.names(name for name in frame.columns if name != key)})"
    extremes = summarize(
        _drop_null_keys(frame, key), [key], low=f"min({row})", high=f"max({row})"
    )
    return extremes.filter("low = high").select(key, "low.*")


def find_patient_faults(collections: Collections, schema: CohortSchema) -> DataFrame:
    """One row per key and collection that keeps it out of the cohort.

    `fault` is missing, conflict or invalid; `n_rows` counts the key's distinct rows there, and
    `bad_columns` names the invalid cells of an invalid row.
    """
    aggregates, findings = {}, []
    for i, (name, fields) in enumerate(schema.collections.items()):
        row = quote(name)
        # Invalid cells are gathered as the bits of a number, which keeps this a hash aggregate.
        valid = (
            cells.is_valid(field, f"{row}.{quote(field.name)}") for field in fields
        )
        bits = " + ".join(
            f"IF({condition}, 0, {1 << j}L)" for j, condition in enumerate(valid)
        )
        named = ", ".join(
            f"IF(getbit(bad_{i}, {j}) = 1, {literal(f.name)}, NULL)"
            for j, f in enumerate(fields)
        )
        aggregates |= {
            f"n_{i}": f"count({row})",
            f"bad_{i}": f"bit_or(IF(NOT {row}._valid, {bits}, NULL))",
        }
        bad_columns = f"IF(n_{i} = 1 AND bad_{i} != 0, concat_ws(',', {named}), NULL)"
        findings.append(
            {"coleccion": literal(name), "n_rows": f"n_{i}", "bad_columns": bad_columns}
        )
    distinct_rows = _drop_null_keys(
        _union_collections(collections, schema), schema.key
    ).distinct()
    return (
        summarize(distinct_rows, [schema.key], **aggregates)
        .selectExpr(quote(schema.key), sql.rows(findings))
        .filter("n_rows != 1 OR bad_columns IS NOT NULL")
        .selectExpr(
            quote(schema.key),
            "coleccion",
            "CASE n_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'invalid' ELSE 'conflict' END AS fault",
            "n_rows",
            "bad_columns",
        )
    )


def find_rejected_rows(
    collections: Collections, gathered: DataFrame, schema: CohortSchema
) -> DataFrame:
    """Every raw row that the cohort leaves out: the key, `coleccion`, `record` as JSON, `reason`."""
    key = quote(schema.key)
    faults = ", ".join(
        f"concat({literal(name)}, ': ', {quote(name + '_fault')})"
        for name in schema.collections
    )
    reasons = gathered.selectExpr(key, f"concat_ws('; ', {faults}) AS reason").filter(
        "reason != ''"
    )
    raw = union_by_name(
        frame.selectExpr(
            key, f"{literal(name)} AS coleccion", f"struct(*) AS {quote(name)}"
        )
        for name, frame in collections.items()
    )
    keyed = lookup_join(
        _drop_null_keys(raw, schema.key), reasons, [schema.key], "inner"
    )
    keyless = derive(raw.filter(f"{key} IS NULL"), reason="'no key'")
    records = ", ".join(
        f"to_json({quote(name)}, map('ignoreNullFields', 'false'))"
        for name in collections
    )
    return union_by_name([keyed, keyless]).selectExpr(
        key, "coleccion", f"coalesce({records}) AS record", "reason"
    )


def report_join_integrity(
    collections: Collections, key: str, strict: bool = False
) -> DataFrame:
    """Report what a plain inner join of the collections would lose, multiply or leave null.

    The join's size follows from per-key counts, so it is never carried out. A figure too large for
    a bigint is null, and its check fails. In strict mode a failed check raises.
    """
    tallies = union_by_name(
        _drop_null_keys(frame, key).selectExpr(
            quote(key), f"{_missing_cell_count(frame)} AS gaps_{i}"
        )
        for i, frame in enumerate(collections.values())
    )
    sources = range(len(collections))
    per_key = summarize(
        tallies,
        [key],
        **{f"n_{i}": f"count(gaps_{i})" for i in sources},
        **{f"gaps_{i}": f"sum(gaps_{i})" for i in sources},
    )
    # Each row of a collection, with its gaps, appears once per combination of the others' rows.
    gaps = (
        _reduce_checked(
            "try_multiply", [f"gaps_{i}", *(f"n_{j}" for j in sources if j != i)]
        )
        for i in sources
    )
    sizes = derive(
        per_key,
        joins=sql.all_of(f"n_{i} > 0" for i in sources),
        n=_reduce_checked("try_multiply", [f"n_{i}" for i in sources]),
        gaps=_reduce_checked("try_add", list(gaps)),
    )
    totals = summarize(
        sizes,
        [],
        expected_patients="count(1)",
        joined_rows=_sum_over_joined_keys("n"),
        joined_patients="count_if(joins)",
        null_cells=_sum_over_joined_keys("gaps"),
    )
    checks = {
        "count_ok": "joined_rows <=> expected_patients",
        "key_ok": "joined_rows <=> joined_patients",
        "nulls_ok": "null_cells <=> 0",
    }
    report = derive(totals, **checks, passed=sql.all_of(checks.values()))
    if strict:
        found = report.first().asDict()
        if not found["passed"]:
            raise DataCheckError(
                f"failed {', '.join(name for name in checks if not found[name])}: {found}"
            )
    return report


def check_complete(table: DataFrame, key: str, expected_rows: int | None = None) -> int:
    """Fail unless the key is unique, no cell is null or NaN and the size is as expected; return it."""
    per_key = summarize(
        table, [key], n="count(1)", gaps=f"sum({_missing_cell_count(table)})"
    )
    keys, rows, gaps = per_key.selectExpr(
        "count(1)", "coalesce(sum(n), 0)", "sum(gaps)"
    ).first()
    if rows != keys:
        raise DataCheckError(f"{key} is not unique: {rows} rows hold {keys} keys")
    if gaps:
        raise DataCheckError(f"{gaps} cells are null or NaN")
    if expected_rows not in (None, rows):
        raise DataCheckError(f"expected {expected_rows} patients, but {rows} are left")
    return rows


def _union_collections(collections: Collections, schema: CohortSchema) -> DataFrame:
    """All raw rows: the key, and the cells with their joint `_valid` in the collection's own struct."""
    parts = []
    for name, fields in schema.collections.items():
        valid = sql.all_of(cells.is_valid(field, quote(field.name)) for field in fields)
        row = f"struct({sql.names(field.name for field in fields)}, {valid} AS _valid)"
        parts.append(
            collections[name].selectExpr(quote(schema.key), f"{row} AS {quote(name)}")
        )
    return union_by_name(parts)


def _drop_null_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(f"{quote(key)} IS NOT NULL")


def _missing_cell_count(frame: DataFrame) -> str:
    """The number of null or NaN cells in a row."""
    values = (
        f"nanvl({quote(name)}, NULL)" if kind == "double" else quote(name)
        for name, kind in frame.dtypes
    )
    return " + ".join(f"int({value} IS NULL)" for value in values)


def _reduce_checked(function: str, operands: list[str]) -> str:
    return reduce(lambda left, right: f"{function}({left}, {right})", operands)


def _sum_over_joined_keys(count: str) -> str:
    """Aggregate: the sum of a per-key count over the keys that join; null if it overflows."""
    return f"""CASE
        WHEN count_if(joins) = 0 THEN 0
        WHEN count_if(joins AND {count} IS NULL) = 0 THEN try_sum(IF(joins, {count}, 0))
    END"""
