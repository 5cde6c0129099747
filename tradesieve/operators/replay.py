"""Reconstruct the inputs and outputs of an end-of-day run for every load day.

Replaying the days sequentially would reclassify the history once per day. Instead, each message is assigned
the date range (span) over which it had a disposition, so one pass is enough regardless of the number
of days. Collected arrays and sorted timelines hold one entry per calendar day.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.clock import load_day, moment
from tradesieve.functions.measures import non_null_array, make_struct
from tradesieve.functions.precedence import (
    has_complete_key,
    pack_by_precedence,
    precedence_order,
    is_unversioned,
)
from tradesieve.functions.rules import (
    STANDARD_RULES,
    Rules,
    validation_disposition,
    first_violation,
)
from tradesieve.operators.classification import is_rejected, is_valid, select_winners
from tradesieve.operators.facts import to_log_entries
from tradesieve.operators.skew import Groups, by_group, min_aggregate
from tradesieve.operators.versions import get_daily_leader_periods


def iter_run_snapshots(
    messages: DataFrame, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each run time with the messages loaded as of that time. The last run includes all messages."""
    for run_time in run_times[:-1]:
        yield run_time, messages.filter(F.col("loaded_at") <= moment(run_time))
    yield run_times[-1], messages


def get_run_days(messages: DataFrame) -> DataFrame:
    """Return the distinct load days, each of which corresponds to a run."""
    return messages.select(load_day().alias("load_day")).distinct()


def _collect_load_days(days: DataFrame) -> Column:
    return days.agg(F.collect_list("load_day")).scalar()


def _explode_span_days(spans: DataFrame, candidate_days: Column) -> DataFrame:
    """Explode each span into one row per candidate day in ``[first_day, end_day)``."""
    first_day = F.col("first_day")
    end_day = F.col("end_day")
    days_in_span = F.filter(
        "_days", lambda day: (day >= first_day) & (end_day.isNull() | (day < end_day))
    )
    return (
        spans.withColumn("_days", candidate_days)
        .withColumn("load_day", F.explode(days_in_span))
        .drop("_days")
    )


def get_leader_spans(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each trade's end-of-day leaders, versioned and unversioned, with their dispositions and date ranges."""
    return (
        get_daily_leader_periods(messages)
        .withColumnsRenamed({"led_from": "first_day", "led_until": "end_day"})
        .withColumn("disposition", validation_disposition(rules))
    )


def get_valid_spans(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the date range over which each message was ``VALID_CURRENT``."""
    return get_leader_spans(messages, rules).filter(is_valid())


def _build_disposition_spans(
    messages: DataFrame, trade_groups: Groups, rules: Rules
) -> DataFrame:
    """Return the date ranges over which each message was valid or rejected, using a single sort order.

    A trade's versioned and unversioned messages are ranked separately. Each message has at most two spans.
    Validation rules determine its disposition until the first day a higher-ranked message is loaded. It becomes
    a lower version permanently from the day the top-ranked message of its version is outranked.
    """
    order = precedence_order()
    version = F.col("version")
    day = load_day()
    with_unversioned_flag = messages.withColumn("_lane", is_unversioned())
    with_preceding = trade_groups.preceding(
        with_unversioned_flag,
        order,
        ["_lane"],
        _beaten=min_aggregate(day),
        _version_above=min_aggregate(version),
    )
    version_outranked_day = F.when(F.col("_version_above") > version, F.col("_beaten"))
    with_preceding = trade_groups.preceding(
        with_preceding,
        order,
        ["_lane"],
        _overtaken=min_aggregate(version_outranked_day),
    )

    outranked_day = F.col("_beaten")
    higher_version_day = F.least("_overtaken", version_outranked_day)
    leader_span = make_struct(
        first_day=day, end_day=outranked_day, disposition=validation_disposition(rules)
    )
    lower_version_span = make_struct(
        first_day=F.greatest(day, higher_version_day),
        end_day=None,
        disposition=schema.LOWER_VERSION,
    )
    spans = [
        F.when(outranked_day.isNull() | (outranked_day > day), leader_span),
        F.when(higher_version_day.isNotNull(), lower_version_span),
    ]
    return with_preceding.select(*messages.columns, F.inline(non_null_array(spans)))


def get_written_spans(
    messages: DataFrame,
    columns: Sequence[str],
    rules: Rules = STANDARD_RULES,
    log_only: bool = False,
) -> DataFrame:
    """Return each message's ``columns`` and the date ranges over which it was written to the valid table or the log.

    A key is logged only by the first run that rejects any of its messages. A message with an incomplete
    key never matches a stored entry, so every run that rejects it logs it again.
    """
    is_logged_once = is_rejected() & has_complete_key()

    def build_spans_with_first_run(df: DataFrame, trade_groups: Groups) -> DataFrame:
        spans = _build_disposition_spans(df, trade_groups, rules).select(
            *columns, "disposition", "first_day", "end_day"
        )
        first_rejection_day = F.min(F.when(is_logged_once, F.col("first_day")))
        selected_spans = spans.filter(is_rejected()) if log_only else spans
        return trade_groups.annotate(
            selected_spans,
            within=schema.LOG_KEY_COLUMNS[1:],
            _first_run=first_rejection_day,
        )

    return (
        by_group(messages, ["trade_id"], build_spans_with_first_run)
        .filter(~is_logged_once | (F.col("first_day") == F.col("_first_run")))
        .withColumn(
            "end_day",
            F.when(is_logged_once, F.date_add("first_day", 1)).otherwise(
                F.col("end_day")
            ),
        )
        .drop("_first_run")
    )


def replay_rejection_log(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Reconstruct the rejection log of daily runs, timestamping each entry at the midnight ending its load day."""
    candidate_days = F.when(has_complete_key(), F.array("first_day")).otherwise(
        _collect_load_days(get_run_days(messages))
    )
    entries = _explode_span_days(
        get_written_spans(messages, messages.columns, rules, log_only=True),
        candidate_days,
    )
    return to_log_entries(entries, F.date_add("load_day", 1).cast("timestamp_ntz"))


def compute_running_totals(
    events: DataFrame, days: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return cumulative sums of ``measures`` as of each of ``days``, starting at each group's first event ``day``."""
    day_window = Window.partitionBy(*by).orderBy("first_day")
    running_totals = (
        events.filter(F.col("day").isNotNull())
        .groupBy(*by, F.col("day").alias("first_day"))
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns({name: F.sum(name).over(day_window) for name in measures})
        .withColumn("end_day", F.lead("first_day").over(day_window))
    )
    return _explode_span_days(running_totals, _collect_load_days(days)).select(
        "load_day", *by, *measures
    )


def spans_to_events(
    spans: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Convert each span to two events that add its ``measures`` on ``first_day`` and subtract them on ``end_day``."""
    start_event = make_struct(day=F.col("first_day"), **measures)
    end_event = make_struct(
        day=F.col("end_day"), **{name: -measure for name, measure in measures.items()}
    )
    return spans.select(*by, F.inline(F.array(start_event, end_event)))


def compute_daily_totals(
    spans: DataFrame, days: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum ``measures`` over the spans covering each of ``days``. A span of any length produces only two event rows."""
    return compute_running_totals(
        spans_to_events(spans, by, **measures),
        days,
        by,
        **{name: F.col(name) for name in measures},
    )


def find_log_discrepancies(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the log keys where the rejection log from daily runs differs from the current classification.

    Once a key is logged, daily runs never add entries for it, update its reason or delete its entries.
    """
    is_still_rejected = F.col("end_day").isNull()

    def summarize_rejections(df: DataFrame, trade_groups: Groups) -> DataFrame:
        return (
            _build_disposition_spans(df, trade_groups, rules)
            .filter(is_rejected())
            .groupBy(*schema.LOG_KEY_COLUMNS, "first_day", "disposition")
            .agg(
                F.count("*").alias("rejected"),
                F.count_if(is_still_rejected).alias("rejected_now"),
            )
            .groupBy(*schema.LOG_KEY_COLUMNS)
            .agg(
                F.min_by("rejected", "first_day").alias("logged"),
                F.sum("rejected_now").alias("rejected_now"),
                F.min_by("disposition", "first_day").alias("logged_reason"),
                F.max(F.when(F.col("rejected_now") > 0, F.col("disposition"))).alias(
                    "current_reason"
                ),
            )
        )

    rejection_stats = by_group(
        messages.filter(has_complete_key()), ["trade_id"], summarize_rejections
    )
    discrepancy_type = (
        F.when(F.col("logged") < F.col("rejected_now"), "MISSING_ENTRIES")
        .when(F.col("logged") > F.col("rejected_now"), "SURPLUS_ENTRIES")
        .when(F.col("logged_reason") != F.col("current_reason"), "REASON_CHANGED")
    )
    return rejection_stats.withColumn("finding", discrepancy_type).filter(
        F.col("finding").isNotNull()
    )


def find_merge_drift(messages: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the trades that daily merges retain in the valid table but a full rebuild drops.

    A merge stores only valid rows. Once an invalid top-ranked message deletes a trade, a valid but
    lower-ranked message loaded on a later day reinserts it.
    """

    def collect_daily_winners(df: DataFrame, _: Groups) -> DataFrame:
        winners = select_winners(df, "trade_id", load_day()).withColumn(
            "fault", first_violation(rules)
        )
        daily_winner = make_struct(
            load_day=load_day(), winner=pack_by_precedence("fault")
        )
        return winners.groupBy("trade_id").agg(
            F.sort_array(F.collect_list(daily_winner))["winner"].alias("winners")
        )

    def merge(stored: Column, incoming: Column) -> Column:
        winner = F.greatest(stored, incoming)
        return F.when(winner["fault"].isNull(), winner)

    null_struct = F.get("winners", -1)
    return (
        by_group(
            messages.filter(has_complete_key()), ["trade_id"], collect_daily_winners
        )
        .withColumn("truth", F.array_max("winners"))
        .filter(F.col("truth.fault").isNotNull())
        .withColumn("merged", F.aggregate("winners", null_struct, merge))
        .filter(F.col("merged").isNotNull())
        .select(
            "trade_id",
            *(
                f"merged.{name}"
                for name in (
                    "version",
                    "notional",
                    "currency",
                    "source_file_name",
                    "loaded_at",
                )
            ),
            F.col("truth.version").alias("true_version"),
            F.col("truth.fault").alias("true_reason"),
        )
    )
