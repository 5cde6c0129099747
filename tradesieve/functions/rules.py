"""Validation rules for the content of a single message, regardless of its version.

A comparison with null never violates a rule. Missing values are handled by the data quality checks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import load_day


class Rule(NamedTuple):
    """A violation condition and the resulting disposition, whose name starts with ``REJECTED_``."""

    disposition: str
    broken: Callable[[], Column]


Rules = Sequence[Rule]


def require_positive(disposition: str, column: str) -> Rule:
    """Reject a value of zero or less."""
    return Rule(disposition, lambda: F.col(column) <= 0)


def require_one_of(
    disposition: str, column: str, allowed_values: Sequence[str]
) -> Rule:
    """Reject a value that does not exactly match one of ``allowed_values``."""
    return Rule(
        disposition,
        lambda: F.col(column).isNotNull() & ~F.col(column).isin(list(allowed_values)),
    )


def require_ordered(disposition: str, start_column: str, end_column: str) -> Rule:
    """Reject a message whose ``end_column`` is less than its ``start_column``."""
    return Rule(disposition, lambda: F.col(end_column) < F.col(start_column))


def require_not_before_load_date(disposition: str, column: str) -> Rule:
    """Reject a date before the load date.

    The load date never changes, so an accepted trade later expires instead of being rejected retroactively.
    """
    return Rule(disposition, lambda: F.col(column) < load_day())


def trade_rules(currencies: Sequence[str] = schema.CURRENCIES) -> Rules:
    """Return the four standard rules in evaluation order."""
    return (
        require_positive(schema.INVALID_NOTIONAL, "notional"),
        require_one_of(schema.INVALID_CURRENCY, "currency", currencies),
        require_ordered(schema.INVALID_DATES, "trade_date", "maturity_date"),
        require_not_before_load_date(schema.PAST_MATURITY, "maturity_date"),
    )


STANDARD_RULES = trade_rules()


def first_violation(rules: Rules = STANDARD_RULES) -> Column:
    """Return the disposition of the first rule a message violates, or null if it is valid."""
    return F.coalesce(
        *(F.when(rule.broken(), rule.disposition) for rule in rules),
        F.lit(None).cast("string")
    )


def passes_rules(rules: Rules = STANDARD_RULES) -> Column:
    """Check whether a message passes all rules. The result is never null."""
    return first_violation(rules).isNull()


def validation_disposition(rules: Rules = STANDARD_RULES) -> Column:
    """Return a message's disposition, assuming no other message for its trade supersedes it."""
    return F.coalesce(first_violation(rules), F.lit(schema.VALID_CURRENT))
