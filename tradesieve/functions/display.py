"""Display formatting for dashboard labels, monetary amounts and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesieve import schema

# Display names of the dispositions.
REASON_LABELS = {
    schema.LOWER_VERSION: "Lower version",
    schema.SUPERSEDED: "Superseded (same version)",
    schema.PAST_MATURITY: "Past maturity",
    schema.INVALID_NOTIONAL: "Invalid notional",
    schema.INVALID_CURRENCY: "Invalid currency",
    schema.INVALID_DATES: "Invalid dates",
}

# Suffixes for abbreviating large amounts, in descending order of magnitude.
MAGNITUDE_SUFFIXES = {"B": 10**9, "M": 10**6, "K": 10**3}


def reason_label(code: Column) -> Column:
    """Return the display name of a disposition, falling back to the code itself if it is unknown."""
    return F.coalesce(
        *(
            F.when(code == known_code, label)
            for known_code, label in REASON_LABELS.items()
        ),
        code
    )


def format_count(count: Column) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)


def format_money(amount: Column, decimals: int, suffix: str = "") -> Column:
    """Format an amount with half-even rounding, e.g. ``$1,250.50``. The symbol is ``$`` regardless of currency."""
    return F.concat(F.lit("$"), F.format_number(amount, decimals), F.lit(suffix))


def format_compact_money(amount: Column) -> Column:
    """Abbreviate an amount, e.g. ``$2.5M``, using whole units below 1,000. The suffix is chosen before rounding."""
    candidates = (
        F.when(
            F.abs(amount) >= magnitude,
            format_money(amount.cast("double") / magnitude, 1, suffix),
        )
        for suffix, magnitude in MAGNITUDE_SUFFIXES.items()
    )
    return F.coalesce(*candidates, format_money(amount, 0))


def format_percent(percent: Column, decimals: int = 0) -> Column:
    """Format a percentage with half-even rounding, e.g. ``40%``."""
    return F.concat(F.format_number(percent, decimals), F.lit("%"))


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp truncated to the minute, e.g. ``2024-01-31 09:05``."""
    return F.substring_index(timestamp.cast("string"), ":", 2)
