"""Helpers for quoting and composing SQL expressions.

Expressions that span dozens of columns are built as SQL strings: Spark parses each in one call,
whereas the Column API needs several round trips to the JVM for every expression node.
"""

from collections.abc import Iterable, Mapping
from itertools import batched

type Scalar = str | bool | int | float | None


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, columns))


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal, escaping strings so that arbitrary input data is safe to embed."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the dollar sign to prevent the parser's `${name}` variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def rows(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per record."""
    return f"inline({array(map(struct, records))})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def total(terms: Iterable[str]) -> str:
    """Sum expressions pairwise, so that the expression tree stays shallow even with thousands of terms."""
    terms = list(terms) or ["0"]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return terms[0]


def case_when(value: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects a branch by matching `value` against string keys."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {when_clauses} ELSE {default} END" if branches else default


def map_lookup(
    value: str, mapping: Mapping[str, Scalar], default: Scalar = None
) -> str:
    """Look up a string in a mapping of literals, falling back to `default`."""
    return case_when(
        value,
        {key: literal(result) for key, result in mapping.items()},
        literal(default),
    )


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Build an IN predicate over string literals; false if `candidates` is empty."""
    return f"({value} IN ({in_list}))" if (in_list := literals(candidates)) else "false"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a one-row generator, so the optimizer does not inline it at each use."""
    return f"explode(array({expression}))"
