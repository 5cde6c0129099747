"""Reports on how amendments and corrections changed trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import load_day
from tradesieve.functions.measures import non_null_array, make_struct
from tradesieve.functions.precedence import has_complete_key, pack_by_precedence
from tradesieve.functions.rules import STANDARD_RULES, Rules, first_violation
from tradesieve.operators.classification import select_winners
from tradesieve.operators.skew import Groups, KeySet, by_group, max_aggregate
from tradesieve.operators.versions import get_first_load_times, overtaken_messages


def lower_version_causes(messages: DataFrame) -> DataFrame:
    """Classify each lower-version message as stale on arrival, amended in the same load or amended later."""
    cause = (
        F.when(F.col("overtaken_at") < F.col("loaded_at"), "STALE_ON_ARRIVAL")
        .when(F.col("overtaken_at") == F.col("loaded_at"), "SAME_LOAD")
        .otherwise("AMENDED_LATER")
    )
    projected = messages.select(
        "trade_id", "version", "source_system", *schema.LINEAGE.names
    )
    return overtaken_messages(projected).withColumn("cause", cause)


def find_field_changes(messages: DataFrame) -> DataFrame:
    """Return one row per trade term that differs between the winning messages of successive versions."""

    def with_previous(df: DataFrame, trade_groups: Groups) -> DataFrame:
        winners = select_winners(df, "trade_id", "version").select(
            "trade_id", "version", *schema.TRADE_TERM_COLUMNS
        )
        return trade_groups.preceding(
            winners,
            ["version"],
            previous=max_aggregate(F.struct("version", *schema.TRADE_TERM_COLUMNS)),
        )

    def diff_field(field: str) -> Column:
        old, new = F.col("previous")[field], F.col(field)
        diff = make_struct(
            field=field, old_value=old.cast("string"), new_value=new.cast("string")
        )
        return F.when(~old.eqNullSafe(new), diff)

    return (
        by_group(messages.filter(has_complete_key()), ["trade_id"], with_previous)
        .filter(F.col("previous").isNotNull())
        .select(
            "trade_id",
            "version",
            F.col("previous.version").alias("previous_version"),
            F.inline(non_null_array(map(diff_field, schema.TRADE_TERM_COLUMNS))),
        )
    )


def version_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing versions between two received versions, regardless of its size."""

    def with_previous(df: DataFrame, trade_groups: Groups) -> DataFrame:
        return trade_groups.preceding(
            get_first_load_times(df), ["version"], previous=max_aggregate("version")
        )

    return (
        by_group(messages.filter(has_complete_key()), ["trade_id"], with_previous)
        .filter(F.col("previous") + 1 < F.col("version"))
        .selectExpr(
            "trade_id",
            "previous + 1 AS first_missing",
            "version - 1 AS last_missing",
            "first_loaded_at AS next_loaded_at",
        )
    )


def contested_corrections(messages: DataFrame) -> DataFrame:
    """Find versions where a message with terms differing from the winner's loaded later or lost on a tie-break."""

    def matches_winner(*columns: str) -> Column:
        return F.struct(*columns) == F.struct(*(f"winner.{name}" for name in columns))

    def count_conflicts(df: DataFrame, version_groups: Groups) -> DataFrame:
        is_conflict = ~matches_winner(*schema.TRADE_TERM_COLUMNS)
        return (
            version_groups.annotate(df, winner=F.max(pack_by_precedence()))
            .groupBy(
                "trade_id",
                "version",
                F.col("winner.source_file_name").alias("winner_file"),
                F.col("winner.notional").alias("winner_notional"),
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if(
                    is_conflict & (F.col("loaded_at") > F.col("winner.loaded_at"))
                ).alias("later_rivals"),
                F.count_if(
                    is_conflict & matches_winner("event_timestamp", "loaded_at")
                ).alias("tied_rivals"),
            )
        )

    return (
        by_group(
            messages.filter(has_complete_key()),
            ["trade_id", "version"],
            count_conflicts,
        )
        .filter("later_rivals > 0 OR tied_rivals > 0")
        .select(
            "trade_id",
            "version",
            "messages",
            "later_rivals",
            "tied_rivals",
            "winner_file",
            "winner_notional",
        )
    )


def vanished_trades(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Find trades removed from the valid trades table by an invalid winning message, with their last valid terms."""
    return (
        messages.filter(has_complete_key())
        .withColumn("fault", first_violation(rules))
        .groupBy("trade_id")
        .agg(
            F.max(pack_by_precedence("fault")).alias("winner"),
            F.max(F.when(F.col("fault").isNull(), pack_by_precedence())).alias("sound"),
        )
        .filter(F.col("winner.fault").isNotNull() & F.col("sound").isNotNull())
        .selectExpr(
            "trade_id",
            "winner.version AS rejected_version",
            "winner.fault AS rejection_reason",
            "winner.source_file_name AS rejected_file",
            "sound.version AS sound_version",
            "sound.notional AS sound_notional",
            "sound.currency AS sound_currency",
            "sound.source_file_name AS sound_file",
        )
    )


def compare_latest_load_to_history(history: DataFrame) -> DataFrame:
    """For each trade in the latest day's load, return its message count and highest version on and before that day.

    The trade ids are identified first, so that all other trades are filtered out before the aggregation.
    """
    is_latest_day = load_day() == F.lit(history.agg(F.max(load_day())).first()[0])
    return (
        KeySet(
            history.filter(is_latest_day & F.col("trade_id").isNotNull()), "trade_id"
        )
        .pick(history)
        .groupBy("trade_id")
        .agg(
            F.count_if(is_latest_day).alias("new_messages"),
            F.max(F.when(is_latest_day, F.col("version"))).alias("new_version"),
            F.count_if(~is_latest_day).alias("earlier_messages"),
            F.max(F.when(~is_latest_day, F.col("version"))).alias("existing_version"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .filter(F.col("new_messages") > 0)
    )
