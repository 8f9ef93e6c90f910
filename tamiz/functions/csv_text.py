"""SQL expressions for parsing the raw text of CSV exports.

Each input file has its own header, and malformed records (an unclosed quote or a wrong field count)
must be distinguished from records with empty fields. `from_csv` supports neither, so lines are split
into fields with a regular expression.
"""

from tamiz.functions.cells import matches
from tamiz.functions.sql import literal, literals

BYTE_ORDER_MARK = "\ufeff"
# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long fields.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_QUOTED_AND_REST = rf"{_QUOTED}([^,]*)"
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_NEXT_FIELD = rf"\G({_FIELD}),"
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def normalise_text(content: str) -> str:
    """Strip the byte order mark, convert CRLF line endings to LF, and append a trailing newline."""
    text = f"IF(startswith({content}, {literal(BYTE_ORDER_MARK)}), substr({content}, 2), {content})"
    return rf"concat(replace({text}, '\r\n', '\n'), '\n')"


def split_into_chunks(text: str, lines_per_chunk: int) -> str:
    """Split normalized text into chunks of `lines_per_chunk` lines; the last chunk may be shorter."""
    pattern = rf"(?:[^\n]*+\n){{1,{lines_per_chunk}}}+"
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def fields(line: str) -> str:
    """Split a line into unquoted fields; null if the line has an unclosed quote."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_FIELD)}, 1)"
    quoted_part, suffix = (
        f"regexp_extract(piece, {literal(_QUOTED_AND_REST)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(piece, '"'), concat(replace({quoted_part}, '""', '"'), {suffix}), piece)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {matches(line, _WELL_FORMED_LINE)} THEN transform({raw_fields}, piece -> {unquoted})
    END"""


def parse_header(line: str) -> str:
    """Parse a header line into trimmed, lowercase column names."""
    return f"transform({fields(line)}, name -> lower(trim(name)))"


def null_if_missing(text: str) -> str:
    """Replace any of the `NULL_TOKENS` with null and leave other values unchanged."""
    return f"IF({text} IN ({literals(NULL_TOKENS)}), NULL, {text})"
