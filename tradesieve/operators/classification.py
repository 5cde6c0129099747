"""Assign a disposition to each trade message.

Messages are ranked before they are validated. If the latest message is invalid, it still takes precedence
over older valid ones, and its trade has no valid row until a valid, higher-ranked message arrives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.precedence import (
    VERSION_TIEBREAK_COLUMNS,
    recency_order,
    pack_by_precedence,
    precedence_order,
    is_unversioned,
)
from tradesieve.functions.rules import (
    STANDARD_RULES,
    Rules,
    validation_disposition,
    passes_rules,
)
from tradesieve.operators.skew import (
    Groups,
    HotKeys,
    SkewedGroups,
    by_group,
    sum_aggregate,
)
from tradesieve.session import checkpoint_dataframe


def select_winners(
    messages: DataFrame,
    *keys: Column | str,
    by: Sequence[str] = VERSION_TIEBREAK_COLUMNS
) -> DataFrame:
    """Return the top-ranked message of each group. The ``by`` columns break ties within a version.

    Spark keeps only each group's top row on the map side, so even a very large group shuffles just one row
    per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*precedence_order(by))
    )
    return (
        messages.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def select_leaders(
    messages: DataFrame, by: Sequence[str] = VERSION_TIEBREAK_COLUMNS
) -> DataFrame:
    """Return each trade's leaders: its top-ranked versioned message and its top-ranked unversioned message."""
    return select_winners(messages, "trade_id", is_unversioned(), by=by)


def current_messages(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the ``VALID_CURRENT`` messages without classifying the rest."""
    return select_leaders(messages).filter(passes_rules(rules))


def disposition(max_version: Column, is_version_winner: Column, rules: Rules) -> Column:
    """Derive the disposition from the trade's highest version and whether the message ranks first in its version."""
    return (
        F.when(F.col("version") < max_version, schema.LOWER_VERSION)
        .when(~is_version_winner, schema.SUPERSEDED)
        .otherwise(validation_disposition(rules))
    )


def is_valid() -> Column:
    """Return whether a classified message belongs in the valid table."""
    return F.col("disposition") == schema.VALID_CURRENT


def is_rejected() -> Column:
    """Return whether a classified message belongs in the rejection log. Superseded messages do not."""
    return F.col("disposition").startswith(schema.REJECTED_PREFIX)


def is_leader() -> Column:
    """Return whether a classified message is top-ranked, regardless of its validity."""
    return ~F.col("disposition").isin(schema.LOWER_VERSION, schema.SUPERSEDED)


def is_contender() -> Column:
    """Return whether a later run may need to reprocess a classified message.

    A leader can be outranked, a superseded message can become a lower version and must then be logged, and a
    lower version with a null trade ID is logged again on every run. All other messages are final.
    """
    is_superseded = F.col("disposition") == schema.SUPERSEDED
    return is_leader() | F.when(is_superseded, ~is_unversioned()).otherwise(
        F.col("trade_id").isNull()
    )


def classify(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add a ``disposition`` to every message. The first matching condition applies:

    1. Its version is below the trade's highest, regardless of arrival order: ``REJECTED_LOWER_VERSION``.
    2. Another message of the same version takes precedence: ``SUPERSEDED_SAME_VERSION``. Among exact
       duplicates, exactly one ranks first.
    3. It violates one of the validation ``rules``: that rule's disposition.
    4. Otherwise ``VALID_CURRENT``.

    All null trade IDs are treated as one trade. The result does not depend on row order or the current date.
    """
    is_hot = HotKeys.find(messages, ["trade_id"]).test
    if is_hot is None:
        ranked = _add_ranking(messages)
    else:
        ranked = _add_ranking(messages.filter(~is_hot)).unionByName(
            _add_ranking_skewed(messages.filter(is_hot))
        )
    disposition_expr = disposition(F.col("max_version"), F.col("wins"), rules)
    return ranked.select(*messages.columns, disposition_expr.alias("disposition"))


def _add_ranking(messages: DataFrame) -> DataFrame:
    """Add ``max_version`` and ``wins`` with one shuffle, one sort and one window pass."""
    trade_window = Window.partitionBy("trade_id").orderBy(*precedence_order())
    max_version = F.first("version").over(
        trade_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_version_winner = (F.row_number().over(trade_window) == 1) | ~F.lag(
        "version"
    ).over(trade_window).eqNullSafe(F.col("version"))
    return messages.withColumns({"max_version": max_version, "wins": is_version_winner})


def _add_ranking_skewed(messages: DataFrame) -> DataFrame:
    """Add the :func:`_add_ranking` columns for hot keys, reading their messages once without shuffling them.

    A checkpoint gives each message a stable row ID that distinguishes exact duplicates. One aggregation then finds
    each trade's highest version and its leaders' IDs. Ranking within lower versions does not affect the result.
    """
    with_row_ids = checkpoint_dataframe(
        messages.withColumn("_number", F.monotonically_increasing_id())
    )
    leader_ids = (
        F.max(F.when(in_group, pack_by_precedence("_number")))["_number"]
        for in_group in (~is_unversioned(), is_unversioned())
    )
    return (
        SkewedGroups(["trade_id"])
        .annotate(
            with_row_ids, max_version=F.max("version"), _leading=F.array(*leader_ids)
        )
        .withColumn(
            "wins", F.array_contains("_leading", F.col("_number")).eqNullSafe(True)
        )
        .drop("_number", "_leading")
    )


def rank_versions(
    messages: DataFrame,
    key: str = "trade_id",
    version: str = "version",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add the trade's ``max_version`` and each message's ``version_rank`` within its own version.

    Ranks start at 1 with no gaps or ties. The latest message ranks first unless a custom ``order`` is given.
    """

    def add_rank_columns(df: DataFrame, trade_groups: Groups) -> DataFrame:
        ranked = trade_groups.preceding(
            df,
            order or recency_order(),
            within=[version],
            _ahead=sum_aggregate(F.lit(1)),
        )
        return trade_groups.annotate(ranked, max_version=F.max(version))

    ranked = by_group(messages, [key], add_rank_columns)
    return ranked.withColumn("version_rank", F.zeroifnull("_ahead") + 1).drop("_ahead")
