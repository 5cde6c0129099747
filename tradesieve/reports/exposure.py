"""Notional exposure reports by load day, maturity and counterparty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct, total_notional
from tradesieve.functions.precedence import is_unversioned
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.components import connected_components
from tradesieve.operators.facts import filter_active_trades
from tradesieve.operators.replay import (
    compute_daily_totals,
    get_run_days,
    compute_running_totals,
    get_valid_spans,
)
from tradesieve.operators.skew import Groups, annotate, by_group
from tradesieve.session import checkpoint_dataframe

# Bookings that match on all of these columns represent the same deal.
DEAL_KEY_COLUMNS = (
    "counterparty",
    "instrument_type",
    "currency",
    "notional",
    "price",
    "trade_date",
    "maturity_date",
)

MOVEMENT_TYPES = ("booked", "amended", "invalidated", "matured")


def _get_active_spans(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return the date range in which each message was valid and had not matured, excluding null currencies."""
    return (
        get_valid_spans(messages, rules)
        .filter(F.col("currency").isNotNull())
        .withColumn("end_day", F.least("end_day", F.date_add("maturity_date", 1)))
        .filter(F.col("end_day").isNull() | (F.col("end_day") > F.col("first_day")))
    )


def daily_active_notional(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the point-in-time active trade count and notional per currency at the end of each load day."""
    measures = {"active_trades": F.lit(1), "notional": F.zeroifnull("notional")}
    totals = compute_daily_totals(
        _get_active_spans(messages, rules),
        get_run_days(messages),
        ["currency"],
        **measures,
    )
    return totals.filter(F.col("active_trades") > 0)


def compute_notional_movements(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute opening active notional, four signed movements and closing notional per load day and currency.

    A trade is ``booked`` when it becomes active. When another active message replaces its current one,
    the difference is ``amended``. It stops being active as ``matured``, or otherwise as ``invalidated``.
    """
    trade_window = Window.partitionBy("trade_id", is_unversioned()).orderBy("first_day")
    first_day = F.col("first_day")
    end_day = F.col("end_day")
    amount = F.zeroifnull("notional")
    ends_at_maturity = F.coalesce(end_day > F.col("maturity_date"), F.lit(False))
    entry_type = F.when(
        F.lag(F.when(~ends_at_maturity, end_day)).over(trade_window) == first_day,
        "amended",
    ).otherwise("booked")
    exit_type = (
        F.when(ends_at_maturity, "matured")
        .when(F.lead(first_day).over(trade_window) == end_day, "amended")
        .otherwise("invalidated")
    )
    span_events = F.array(
        make_struct(day=first_day, kind=entry_type, amount=amount),
        make_struct(day=end_day, kind=exit_type, amount=-amount),
    )
    events = (
        _get_active_spans(messages, rules)
        .withColumn("events", span_events)
        .select("currency", F.inline("events"))
    )

    measures = {
        movement: F.when(F.col("kind") == movement, F.col("amount")).otherwise(0)
        for movement in MOVEMENT_TYPES
    }
    running_totals = compute_running_totals(
        events,
        get_run_days(messages),
        ["currency"],
        closing=F.col("amount"),
        **measures,
    )
    currency_window = Window.partitionBy("currency").orderBy("load_day")
    return running_totals.select(
        "load_day",
        "currency",
        F.lag("closing", default=0).over(currency_window).alias("opening"),
        *(
            (F.col(movement) - F.lag(movement, default=0).over(currency_window)).alias(
                movement
            )
            for movement in MOVEMENT_TYPES
        ),
        "closing",
    )


def maturity_ladder(trades: DataFrame) -> DataFrame:
    """Compute maturing and remaining active notional per currency and month. Null maturities count as latest."""
    later_months_window = (
        Window.partitionBy("currency")
        .orderBy(F.desc_nulls_first("maturity_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_active_trades(trades)
        .filter(F.col("currency").isNotNull())
        .groupBy("currency", F.trunc("maturity_date", "month").alias("maturity_month"))
        .agg(F.count("*").alias("trades"), total_notional().alias("notional"))
        .withColumn(
            "remaining_notional",
            F.zeroifnull(F.sum("notional").over(later_months_window)),
        )
    )


def normalize_counterparty_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces, preserving punctuation and accents."""
    return F.lower(F.trim(F.regexp_replace(name, " {2,}", " ")))


def get_top_counterparties(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top counterparties by active notional per currency, with their share of the currency total."""
    exposures = (
        filter_active_trades(trades)
        .withColumn(
            "counterparty_key", normalize_counterparty_name(F.col("counterparty"))
        )
        .filter(
            F.col("currency").isNotNull()
            & F.col("notional").isNotNull()
            & (F.trim("counterparty") != "")
        )
    )
    currency_totals = exposures.groupBy("currency").agg(
        F.sum("notional").cast("double").alias("total")
    )
    rank_window = Window.partitionBy("currency").orderBy(
        F.desc("notional"), "counterparty_key"
    )
    return (
        exposures.groupBy("currency", "counterparty_key")
        .agg(F.count("*").alias("trades"), total_notional().alias("notional"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(currency_totals, "currency")
        .select(
            "currency",
            F.col("place").cast("bigint"),
            "counterparty_key",
            "trades",
            "notional",
            F.try_divide("notional", "total").alias("share"),
        )
    )


def build_notional_cube(trades: DataFrame) -> DataFrame:
    """Build a cube of trade counts, counterparty counts and unconverted notional by currency, instrument and status.

    Pre-aggregates to one row per counterparty and dimension combination, as the cube expands each row eightfold.
    """
    dimensions_by_flag = {
        "by_currency": "currency",
        "by_instrument": "instrument_type",
        "by_status": "trade_status",
    }
    return (
        trades.groupBy(*dimensions_by_flag.values(), "counterparty")
        .agg(F.count("*").alias("trades"), F.sum("notional").alias("notional"))
        .cube(*dimensions_by_flag.values())
        .agg(
            *(
                (F.grouping(dimension) == 0).alias(flag)
                for flag, dimension in dimensions_by_flag.items()
            ),
            F.sum("trades").alias("trades"),
            F.count_distinct("counterparty").alias("counterparties"),
            total_notional().alias("notional"),
        )
        .select(
            *dimensions_by_flag,
            *dimensions_by_flag.values(),
            "trades",
            "counterparties",
            "notional",
        )
    )


def duplicate_bookings(trades: DataFrame) -> DataFrame:
    """Find deals booked under multiple trade IDs. Return one row per ID, with the booking count and lowest ID."""

    def add_booking_stats(df: DataFrame, deal_groups: Groups) -> DataFrame:
        return deal_groups.annotate(
            df.distinct(), bookings=F.count("*"), first_trade_id=F.min("trade_id")
        )

    return by_group(
        trades.select("trade_id", *DEAL_KEY_COLUMNS).dropna(),
        DEAL_KEY_COLUMNS,
        add_booking_stats,
    ).filter(F.col("bookings") > 1)


def group_linked_counterparties(messages: DataFrame) -> DataFrame:
    """Group counterparty names into connected components linked by shared trades (respellings or transfers).

    Each name on a trade is linked to that trade's minimum name, so a trade adds only one edge per name.
    """

    def build_edges(df: DataFrame, trade_groups: Groups) -> DataFrame:
        return trade_groups.annotate(df.distinct(), other=F.min("node"))

    trade_nodes = messages.filter(F.trim("counterparty") != "").select(
        "trade_id", F.col("counterparty").alias("node")
    )
    components = connected_components(
        by_group(
            trade_nodes.filter(F.col("trade_id").isNotNull()), ["trade_id"], build_edges
        )
    )
    members = checkpoint_dataframe(
        trade_nodes.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("counterparty"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return annotate(
        members,
        ["component"],
        group_name=F.min("counterparty"),
        group_size=F.count("*"),
    ).drop("component")


def compute_group_exposure(
    trades: DataFrame, counterparty_groups: DataFrame
) -> DataFrame:
    """Compute active notional per currency and counterparty group from :func:`group_linked_counterparties`.

    ``largest_name_notional`` is the largest single-name exposure in the group. A name that appears in
    no message forms its own group, and null and blank names form the null group, so the groups of a
    currency sum to its total active notional.
    """
    return (
        filter_active_trades(trades)
        .filter(F.col("currency").isNotNull())
        .groupBy("counterparty", "currency")
        .agg(F.count("*").alias("trades"), total_notional().alias("name_notional"))
        .join(counterparty_groups, "counterparty", "left")
        .withColumn(
            "group_name",
            F.coalesce(
                "group_name",
                F.when(F.trim("counterparty") != "", F.col("counterparty")),
            ),
        )
        .groupBy("group_name", "currency")
        .agg(
            F.count("counterparty").alias("names"),
            F.sum("trades").alias("trades"),
            total_notional("name_notional").alias("notional"),
            F.max("name_notional").alias("largest_name_notional"),
        )
    )
