"""Table-level data quality checks, as opposed to the validation rules applied to individual messages."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.measures import non_null_array, make_struct
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.skew import annotate
from tradesieve.session import create_small_dataframe

PASS = "PASS"
FAIL = "FAIL"

# Fields that must be non-null for a message to be complete.
REQUIRED_FIELDS = (
    "trade_id",
    "version",
    "trade_date",
    "maturity_date",
    "notional",
    "currency",
    "counterparty",
)

_CHECK_METADATA_SCHEMA = schema.build_schema(
    number=schema.INTEGER,
    relation=schema.TEXT,
    check_name=schema.TEXT,
    column_name=schema.TEXT,
    counting=schema.TEXT,
)


class FailureCountMode(Enum):
    """How a check's failures are counted."""

    ROWS = "each offending row"
    VALUES = "each distinct offending value"
    REPEATED_VALUES = "each offending value that is on more than one row"


@dataclass(frozen=True)
class Check:
    """A named check on one column. ``offends`` returns a predicate that matches violating rows."""

    name: str
    column: str
    offends: Callable[[], Column]
    counting: FailureCountMode = FailureCountMode.ROWS


class Subset(NamedTuple):
    """A relation defined by a filter on ``rows``. Subsets of the same DataFrame are checked in one scan."""

    rows: DataFrame
    condition: Column


Relations = Mapping[str, DataFrame | Subset]
CheckSuite = Mapping[str, Sequence[Check]]


def occurrence_column_name(column: str) -> str:
    """Return the name of the column that holds the row count for each value of ``column``."""
    return f"{column}_rows"


def not_null(column: str) -> Check:
    """Build a check that counts one failure per row with a null value. Empty strings pass."""
    return Check("not_null", column, lambda: F.col(column).isNull())


def unique(column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(
        "unique",
        column,
        lambda: F.col(column).isNotNull(),
        FailureCountMode.REPEATED_VALUES,
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct value not in ``values``. Nulls pass."""
    return Check(
        "accepted_values",
        column,
        lambda: ~F.col(column).isin(list(values)),
        FailureCountMode.VALUES,
    )


def date_order(start_column: str, end_column: str) -> Check:
    """Build a check that counts one failure per row where ``end_column`` is before ``start_column``."""
    return Check(
        "date_order", end_column, lambda: F.col(end_column) < F.col(start_column)
    )


def standard_suite(rules: Rules = STANDARD_RULES) -> CheckSuite:
    """Return the 16 standard checks for a run, keyed by relation name."""
    dispositions = [schema.VALID_CURRENT, schema.SUPERSEDED, schema.LOWER_VERSION]
    dispositions += [rule.disposition for rule in rules]
    return {
        "staged": [not_null(column) for column in REQUIRED_FIELDS],
        "classified": [
            not_null("trade_id"),
            not_null("disposition"),
            accepted_values("disposition", dispositions),
        ],
        "valid": [
            not_null("trade_id"),
            unique("trade_id"),
            not_null("trade_status"),
            accepted_values("trade_status", [schema.ACTIVE, schema.EXPIRED]),
            date_order("trade_date", "maturity_date"),
        ],
        "rejected": [not_null("rejection_reason")],
    }


def _build_violation(check_id: int, check: Check, in_relation: Column) -> Column:
    value = (
        F.lit(None) if check.counting is FailureCountMode.ROWS else F.col(check.column)
    )
    return F.when(
        in_relation & check.offends(),
        make_struct(number=check_id, value=value.cast("string")),
    )


def run_checks(relations: Relations, suite: CheckSuite) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``. All checks run even if some fail.

    Each table is scanned once for all its checks, and all violations are counted in one aggregation.
    """
    violations_by_df = defaultdict(list)
    check_metadata = []
    for relation_name, checks in suite.items():
        relation = relations[relation_name]
        df, condition = (
            relation if isinstance(relation, Subset) else (relation, F.lit(True))
        )
        for check in checks:
            check_id = len(check_metadata)
            violations_by_df[df].append(_build_violation(check_id, check, condition))
            check_metadata.append(
                dict(
                    zip(
                        _CHECK_METADATA_SCHEMA.names,
                        (
                            check_id,
                            relation_name,
                            check.name,
                            check.column,
                            check.counting.name,
                        ),
                    )
                )
            )

    aggregates = {
        FailureCountMode.ROWS: F.sum("count"),
        FailureCountMode.VALUES: F.count("*"),
        FailureCountMode.REPEATED_VALUES: F.count_if(F.col("count") > 1),
    }
    failure_counts = (
        reduce(
            DataFrame.union,
            (
                df.select(F.inline(non_null_array(violations)))
                for df, violations in violations_by_df.items()
            ),
        )
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(*(aggregate.alias(mode.name) for mode, aggregate in aggregates.items()))
    )
    failures = F.coalesce(
        *(
            F.when(F.col("counting") == mode.name, F.col(mode.name))
            for mode in FailureCountMode
        ),
        F.lit(0),
    )
    return (
        create_small_dataframe(
            failure_counts.sparkSession, check_metadata, _CHECK_METADATA_SCHEMA
        )
        .join(failure_counts, "number", "left")
        .select("relation", "check_name", "column_name", failures.alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, PASS).otherwise(FAIL))
    )


def get_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each input row once per check it fails, with ``check_name`` and ``column_name`` prepended.

    A uniqueness check also adds the column named by :func:`occurrence_column_name`.
    """
    failure_conditions = {}
    for check in checks:
        failure_conditions[check] = check.offends()
        if check.counting is FailureCountMode.REPEATED_VALUES:
            df = annotate(
                df,
                [check.column],
                **{occurrence_column_name(check.column): F.count_if(check.offends())},
            )
            failure_conditions[check] &= F.col(occurrence_column_name(check.column)) > 1
    failed_checks = non_null_array(
        F.when(
            failure_conditions[check],
            make_struct(check_name=check.name, column_name=check.column),
        )
        for check in checks
    )
    return df.filter(reduce(or_, failure_conditions.values())).select(
        F.inline(failed_checks), "*"
    )
