"""Compare the valid trades derived from two subsets of the same messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import moment
from tradesieve.functions.measures import make_struct
from tradesieve.functions.precedence import (
    has_complete_key,
    pack_by_precedence,
    is_unversioned,
)
from tradesieve.functions.rules import (
    STANDARD_RULES,
    Rules,
    validation_disposition,
    passes_rules,
)
from tradesieve.operators.classification import select_leaders
from tradesieve.operators.facts import has_matured


def compare_valid_messages(
    messages: DataFrame,
    old_filter: Column,
    new_filter: Column,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each trade's valid message under both filters, grouping versioned and unversioned messages separately.

    Results are packed into ``old`` and ``new`` structs, which are null if there is no valid message. One
    aggregation computes both, which avoids building and joining two tables.
    """
    filters = {"old": old_filter, "new": new_filter}
    return (
        messages.withColumn("sound", passes_rules(rules))
        .groupBy("trade_id", is_unversioned())
        .agg(
            *(
                F.max(F.when(condition, pack_by_precedence("sound"))).alias(side)
                for side, condition in filters.items()
            )
        )
        .select(
            "trade_id",
            *(
                F.when(F.col(side)["sound"], F.col(side)).alias(side)
                for side in filters
            ),
        )
    )


def _old_and_new_columns(field: str, suffix: str) -> list[Column]:
    return [F.col(side)[field].alias(f"{side}_{suffix}") for side in ("old", "new")]


def get_changes_between(
    messages: DataFrame,
    old_run_time: datetime,
    new_run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return inserts, updates, deletes and expiries from the run at ``old_run_time`` to one over all ``messages``."""
    comparison = compare_valid_messages(
        messages.filter(has_complete_key()),
        F.col("loaded_at") <= moment(old_run_time),
        F.lit(True),
        rules,
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(
            old.eqNullSafe(new),
            F.when(has_matured(new_run_time) & ~has_matured(old_run_time), "EXPIRE"),
        )
        .when(old.isNull(), "INSERT")
        .when(new.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        comparison.withColumn("maturity_date", new["maturity_date"])
        .select(
            "trade_id",
            change_type.alias("change"),
            *_old_and_new_columns("version", "version"),
            *_old_and_new_columns("notional", "notional"),
        )
        .filter(F.col("change").isNotNull())
    )


def get_changes_by_version(comparison: DataFrame) -> DataFrame:
    """Return the restored, removed and replaced trade versions in a :func:`compare_valid_messages` result."""
    old, new = F.col("old"), F.col("new")
    null_struct = F.when(F.lit(False), old)
    pairs = F.when(
        old["version"] != new["version"],
        F.array(
            make_struct(old=old, new=null_struct), make_struct(old=null_struct, new=new)
        ),
    ).otherwise(F.array(make_struct(old=old, new=new)))
    change_type = (
        F.when(old.isNull(), "RESTORED")
        .when(new.isNull(), "REMOVED")
        .otherwise("REPLACED")
    )
    old_file, new_file = _old_and_new_columns("source_file_name", "file")
    old_notional, new_notional = _old_and_new_columns("notional", "notional")
    return (
        comparison.filter(~old.eqNullSafe(new))
        .select("trade_id", F.inline(pairs))
        .select(
            "trade_id",
            F.coalesce(old["version"], new["version"]).alias("version"),
            change_type.alias("change"),
            old_file,
            old_notional,
            new_file,
            new_notional,
        )
    )


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    tagged_before = before.withColumn("is_new", F.lit(False))
    return tagged_before.unionByName(
        after.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def _old_and_new_aggregates() -> list[Column]:
    return [
        F.max(F.when(F.col("is_new") == (side == "new"), pack_by_precedence())).alias(
            side
        )
        for side in ("old", "new")
    ]


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row counting the trades inserted, updated and deleted between two snapshots of valid messages."""
    exists_before = F.col("rows_before") > 0
    exists_after = F.col("rows_after") > 0
    return (
        _union_snapshots(before, after)
        .groupBy("trade_id", is_unversioned())
        .agg(*_old_and_new_aggregates())
        .groupBy("trade_id")
        .agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.bool_and(F.col("old").eqNullSafe(F.col("new"))).alias("same"),
        )
        .agg(
            F.count_if(~exists_before).alias("inserted"),
            F.count_if(exists_before & exists_after & ~F.col("same")).alias("updated"),
            F.count_if(~exists_after).alias("deleted"),
        )
    )


def find_corrections(valid_before: DataFrame, leaders_after: DataFrame) -> DataFrame:
    """Return versions whose valid message a repair added, removed or corrected, given the reclassified leaders."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "ADDED")
        .when(new.isNull(), "REMOVED")
        .otherwise("CORRECTED")
    )
    value_columns = (
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("currency", "notional")
    )
    return (
        _union_snapshots(valid_before, leaders_after)
        .groupBy("trade_id", "version")
        .agg(*_old_and_new_aggregates(), F.max("disposition").alias("disposition"))
        .withColumn("new", F.when(F.col("disposition") == schema.VALID_CURRENT, new))
        .filter(~old.eqNullSafe(new))
        .select(
            "trade_id",
            "version",
            change_type.alias("change"),
            *value_columns,
            "disposition",
        )
    )


def compare_rule_sets(
    messages: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Return messages whose disposition changes under ``new_rules``. Validation rules apply only to leaders."""
    return (
        select_leaders(messages)
        .withColumns(
            {
                "old_disposition": validation_disposition(old_rules),
                "new_disposition": validation_disposition(new_rules),
            }
        )
        .filter(F.col("old_disposition") != F.col("new_disposition"))
    )
