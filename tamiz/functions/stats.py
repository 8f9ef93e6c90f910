"""Statistical expressions that Spark lacks, or whose built-in versions fail on degenerate input."""

REPORT_DECIMALS = 4


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_for_report(value: str) -> str:
    """Round a value to `REPORT_DECIMALS` places using half-even rounding."""
    return f"bround({value}, {REPORT_DECIMALS})"


def class_counts(label: str = "label") -> dict[str, str]:
    """Return aggregate expressions that count the `negatives` and `positives` of a 0/1 label."""
    return {
        "negatives": f"count_if({label} = 0)",
        "positives": f"count_if({label} = 1)",
    }


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate; null if either column is constant, where `corr` raises in ANSI mode."""
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {r}, NULL)"


def quantile_bin(num_below: str, total: str, num_bins: int) -> str:
    """Return the zero-based quantile bin of a value that is strictly greater than `num_below` of `total` values.

    Bin edge k is the value at sorted position floor(k * (total - 1) / num_bins), and the bin index is the
    number of edges strictly below the value. It can be derived from ranks alone, so the edges never
    need to be looked up, and ties always fall in the same bin.
    """
    return f"int(IF({num_below} = 0, 0, ({num_bins} * ({num_below}) - 1) DIV ({total} - 1)))"


def total_entropy(negatives: str, positives: str) -> str:
    """Compute the binary entropy of a group in nats, multiplied by the group size."""
    terms = (
        f"IF({n} > 0, {n} * ln(({negatives} + {positives}) / {n}), 0D)"
        for n in (negatives, positives)
    )
    return f"({' + '.join(terms)})"


def digamma(x: str) -> str:
    """Approximate digamma for x >= 1 to about 1e-8, using four recurrence steps and the asymptotic series."""
    y = f"(double({x}) + 4)"
    series = f"ln({y}) - 1 / (2 * {y}) - pow({y}, -2) / 12 + pow({y}, -4) / 120 - pow({y}, -6) / 252"
    return f"({series} - 1 / ({y} - 1) - 1 / ({y} - 2) - 1 / ({y} - 3) - 1 / ({y} - 4))"


def log_gamma(x: str) -> str:
    """Approximate log-gamma for x >= 1 to about 1e-8, using four recurrence steps and Stirling's series."""
    y = f"(double({x}) + 4)"
    correction = f"1 / (12 * {y}) - pow({y}, -3) / 360 + pow({y}, -5) / 1260"
    series = f"({y} - 0.5D) * ln({y}) - {y} + ln(2 * pi()) / 2 + {correction}"
    return f"({series} - ln(({y} - 1) * ({y} - 2) * ({y} - 3) * ({y} - 4)))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
