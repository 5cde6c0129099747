"""Derive each trade's message history from version and arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.clock import load_day, seconds_between
from tradesieve.functions.precedence import (
    CROSS_LOAD_ORDER_COLUMNS,
    PRECEDENCE_SCHEMA,
    has_complete_key,
    pack_by_precedence,
    precedence_order,
    is_unversioned,
)
from tradesieve.functions.rules import (
    STANDARD_RULES,
    Rules,
    first_violation,
    passes_rules,
)
from tradesieve.operators.classification import disposition, select_winners
from tradesieve.operators.skew import (
    Groups,
    HotKeys,
    SkewedGroups,
    by_group,
    max_aggregate,
    join_skew_aware,
    min_aggregate,
)
from tradesieve.session import checkpoint_dataframe


def outranks(other: Column) -> Column:
    """Check whether a message takes precedence over the packed message ``other``. True if ``other`` is null."""
    return other.isNull() | (pack_by_precedence() > other)


def get_first_load_times(messages: DataFrame) -> DataFrame:
    """Return the earliest load time for each version of each trade."""
    return messages.groupBy("trade_id", "version").agg(
        F.min("loaded_at").alias("first_loaded_at")
    )


def overtaken_messages(messages: DataFrame) -> DataFrame:
    """Return messages superseded by a higher version, with ``overtaken_at``: when a higher version first loaded."""

    def add_superseded_time(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.preceding(
            get_first_load_times(df),
            [F.desc("version")],
            overtaken_at=min_aggregate("first_loaded_at"),
        )

    versioned = messages.filter(~is_unversioned())
    superseded = by_group(versioned, ["trade_id"], add_superseded_time).filter(
        F.col("overtaken_at").isNotNull()
    )
    return join_skew_aware(
        versioned, superseded.drop("first_loaded_at"), ["trade_id", "version"]
    )


def _build_leader_periods(
    messages: DataFrame, groups: Groups, arrival_time: Column
) -> DataFrame:
    arrivals = messages.withColumns(
        {"_lane": is_unversioned(), "led_from": arrival_time}
    )
    candidates = select_winners(arrivals, "trade_id", "_lane", "led_from")
    with_prior_leader = groups.preceding(
        candidates,
        ["led_from"],
        within=["_lane"],
        _rival=max_aggregate(pack_by_precedence()),
    )
    leaders = with_prior_leader.filter(outranks(F.col("_rival"))).drop("_rival")
    periods = groups.preceding(
        leaders,
        [F.desc("led_from")],
        within=["_lane"],
        led_until=min_aggregate("led_from"),
    )
    return periods.drop("_lane")


def get_leader_periods(messages: DataFrame) -> DataFrame:
    """Return each message that ranked first on arrival, with ``led_from`` and the exclusive ``led_until``.

    A trade's versioned and unversioned messages are ranked separately. A superseded message never ranks first
    again, so these periods give point-in-time results without reclassifying for each timestamp.
    """
    return by_group(
        messages,
        ["trade_id"],
        lambda df, groups: _build_leader_periods(df, groups, F.col("loaded_at")),
    )


def get_daily_leader_periods(messages: DataFrame) -> DataFrame:
    """Return :func:`get_leader_periods` as of the end of each day.

    Map-side aggregation reduces a hot trade to at most one versioned and one unversioned message per day,
    so standard windows are sufficient.
    """
    return by_group(
        messages,
        ["trade_id"],
        lambda df, groups: _build_leader_periods(df, Groups(groups.keys), load_day()),
    )


def validity_periods(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each message that was ever its trade's valid record, with ``valid_from`` and the exclusive ``valid_to``.

    A trade's periods never overlap; there is a gap while an invalid message ranks first.
    """
    periods = get_leader_periods(messages.filter(has_complete_key()))
    return periods.filter(passes_rules(rules)).withColumnsRenamed(
        {"led_from": "valid_from", "led_until": "valid_to"}
    )


def find_invalid_periods(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each period in which a trade's top-ranked messages were invalid, up to the valid correction, if any.

    The source and reason come from the period's first message; ``invalid_leaders`` counts all of its messages.
    """

    def add_repaired_at(df: DataFrame, groups: Groups) -> DataFrame:
        periods = _build_leader_periods(df, groups, F.col("loaded_at"))
        validated = periods.select(
            "trade_id",
            "led_from",
            "source_system",
            first_violation(rules).alias("fault"),
        )
        next_valid_time = min_aggregate(
            F.when(F.col("fault").isNull(), F.col("led_from"))
        )
        return groups.preceding(
            validated, [F.desc("led_from")], repaired_at=next_valid_time
        )

    return (
        by_group(messages.filter(has_complete_key()), ["trade_id"], add_repaired_at)
        .filter(F.col("fault").isNotNull())
        .groupBy("trade_id", "repaired_at")
        .agg(
            F.min("led_from").alias("invalid_from"),
            F.min_by("source_system", "led_from").alias("source_system"),
            F.min_by("fault", "led_from").alias("rejection_reason"),
            F.count("*").alias("invalid_leaders"),
        )
        .withColumn(
            "repair_seconds",
            seconds_between(F.col("invalid_from"), F.col("repaired_at")),
        )
    )


def classify_on_arrival(
    messages: DataFrame,
    history: DataFrame,
    rules: Rules = STANDARD_RULES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add each message's ``verdict`` and the highest ``known_version`` as of its load time.

    Messages with the same load time arrive together. ``history`` represents everything loaded before
    ``messages``; only the ``PRECEDENCE_SCHEMA`` columns of its top-ranked messages are needed.
    ``hot_keys`` are detected if not provided.

    Each load is processed in descending precedence order, so ties go to the message processed first.
    """
    precedence = pack_by_precedence(by=CROSS_LOAD_ORDER_COLUMNS)

    def add_prior_leaders(df: DataFrame, groups: Groups) -> DataFrame:
        # Checkpoint hot rows: range partitioning reads them twice, and a micro-batch can only be read in full.
        return groups.preceding(
            checkpoint_dataframe(df) if isinstance(groups, SkewedGroups) else df,
            ["_new", "loaded_at", *precedence_order()],
            _numbered=max_aggregate(F.when(~is_unversioned(), precedence)),
            _unnumbered=max_aggregate(F.when(is_unversioned(), precedence)),
        )

    prior_messages = history.select(
        *PRECEDENCE_SCHEMA.names, F.lit(False).alias("_new")
    )
    arrivals = messages.withColumn("_new", F.lit(True)).unionByName(
        prior_messages, allowMissingColumns=True
    )
    hot_keys = hot_keys or HotKeys.find(arrivals, ["trade_id"])
    known_version = F.greatest("version", "_numbered.version")
    prior_leader = F.when(is_unversioned(), F.col("_unnumbered")).otherwise(
        F.col("_numbered")
    )
    is_new_leader = prior_leader.isNull() | (precedence > prior_leader)
    return (
        hot_keys.by_group(arrivals, add_prior_leaders)
        .filter("_new")
        .select(
            *messages.columns,
            known_version.alias("known_version"),
            disposition(known_version, is_new_leader, rules).alias("verdict"),
        )
    )
