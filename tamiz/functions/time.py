"""Date and time expressions that do not depend on the session time zone."""

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"
