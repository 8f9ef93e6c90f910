"""SQL expressions for validating and parsing raw cell values."""

from collections.abc import Sequence

from tamiz.functions.sql import literal, literals
from tamiz.schema import Field, FieldKind

# Accepted formats for numeric strings; leading and trailing spaces are allowed.
INT_PATTERN = r"\A *-?[0-9]{1,9} *\z"
DOUBLE_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
DECIMAL_COMMA_PATTERN = r"\A *-?[0-9]+([,.][0-9]+)? *\z"


def matches(text: str, pattern: str) -> str:
    """Check whether a string matches a regular expression; null for null input."""
    return f"({text} RLIKE {literal(pattern)})"


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def parse_decimal_comma(text: str) -> str:
    """Parse a number with a comma or point as its decimal separator; null if the string is malformed."""
    return (
        f"IF({matches(text, DECIMAL_COMMA_PATTERN)}, {_cast_decimal_comma(text)}, NULL)"
    )


def level_index(text: str, levels: Sequence[str]) -> str:
    """Return the zero-based index of a string in `levels`, or null if it is not found."""
    return f"int(nullif(array_position(array({literals(levels)}), {text}), 0) - 1)"


def is_valid(field: Field, cell: str) -> str:
    """Check whether a raw value is non-null and valid for its field kind; never evaluates to null."""
    condition = {
        FieldKind.DOUBLE: is_finite(cell),
        FieldKind.FLAG: f"{cell} IN (0, 1)",
        FieldKind.ORDINAL: f"{cell} IN ({literals(field.levels)})",
        FieldKind.DECIMAL_TEXT: matches(cell, DECIMAL_COMMA_PATTERN),
    }.get(field.kind, "true")
    return f"({cell} IS NOT NULL AND {condition})"


def clean_value(field: Field, cell: str) -> str:
    """Convert an already validated raw value, casting decimal strings to double."""
    return _cast_decimal_comma(cell) if field.kind is FieldKind.DECIMAL_TEXT else cell


def parse_csv_field(raw_type: str, text: str) -> str:
    """Parse a CSV field as an int, double or string; null if it does not match the type's format."""
    pattern = {"int": INT_PATTERN, "double": DOUBLE_PATTERN}.get(raw_type)
    return (
        f"CAST(IF({matches(text, pattern)}, {text}, NULL) AS {raw_type})"
        if pattern
        else text
    )


def _cast_decimal_comma(text: str) -> str:
    return f"try_cast(replace({text}, ',', '.') AS double)"
