"""Data profiling reports that compare the feed's actual contents with expectations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tradesieve import schema
from tradesieve.functions.clock import load_day
from tradesieve.functions.measures import non_null_array, make_struct, total_notional
from tradesieve.functions.payload import json_type, get_string_field
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.staging import with_document, with_trade_id

ACCEPTED_CODES = {
    "currency": schema.CURRENCIES,
    "instrument_type": schema.INSTRUMENTS,
    "status": schema.BOOKING_STATUSES,
}

PROFILED_FIELDS = [name for name in schema.PAYLOAD.names if name != "source_system"]

RULE_FLAGS = {
    schema.INVALID_NOTIONAL: "bad_notional",
    schema.INVALID_CURRENCY: "bad_currency",
    schema.INVALID_DATES: "bad_dates",
    schema.PAST_MATURITY: "past_maturity",
}


def _load_range_aggregates() -> list[Column]:
    return [
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]


def profile_columns(messages: DataFrame) -> DataFrame:
    """Compute exact null, blank and distinct counts per source system and payload field."""
    string_columns = [F.col(name).cast("string") for name in PROFILED_FIELDS]
    value, row_count = F.col("value"), F.col("count")
    return (
        messages.unpivot("source_system", string_columns, "column_name", "value")
        .groupBy("source_system", "column_name", "value")
        .count()
        .groupBy("source_system", "column_name")
        .agg(
            F.sum(row_count).alias("messages"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
        )
    )


def unaccepted_values(
    messages: DataFrame, accepted_codes: Mapping[str, Sequence[str]] = ACCEPTED_CODES
) -> DataFrame:
    """Find non-null codes outside each column's accepted list, with message counts and first and last load times."""
    violations = non_null_array(
        F.when(
            ~F.col(name).isin(list(codes)),
            make_struct(column_name=name, bad_value=F.col(name)),
        )
        for name, codes in accepted_codes.items()
    )
    return (
        messages.select(F.inline(violations), "loaded_at")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("messages"), *_load_range_aggregates())
    )


def count_rule_overlaps(
    messages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count messages and trades per combination of rule violations, including those masked by the first failure."""
    violation_flags = (
        F.coalesce(rule.broken(), F.lit(False)).alias(
            RULE_FLAGS.get(rule.disposition, rule.disposition.lower())
        )
        for rule in rules
    )
    return messages.groupBy(*violation_flags).agg(
        F.count("*").alias("messages"), F.count_distinct("trade_id").alias("trades")
    )


def detect_schema_drift(
    landing_df: DataFrame, expected_schema: StructType = schema.PAYLOAD
) -> DataFrame:
    """Report each source's top-level keys and JSON types, their load times and whether they match ``expected_schema``."""
    expected_fields = [
        make_struct(
            field=field.name,
            json_type="number" if isinstance(field.dataType, NumericType) else "string",
        )
        for field in expected_schema
    ]
    document = F.col("document")
    return (
        with_document(landing_df, "raw_payload")
        .withColumn("source_system", get_string_field(document, "source_system"))
        .select(
            "source_system",
            "loaded_at",
            F.explode(document.try_cast("map<string, variant>")),
        )
        .groupBy(
            "source_system",
            F.col("key").alias("field"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("messages"), *_load_range_aggregates())
        .withColumn("expected", F.struct("field", "json_type").isin(expected_fields))
    )


def build_landing_manifest(landing_df: DataFrame) -> DataFrame:
    """Count the rows, source files and trades in a landing table per load day."""
    return (
        with_trade_id(landing_df)
        .groupBy(load_day().alias("load_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file_name").alias("source_files"),
            F.count_distinct("trade_id").alias("trades"),
            *_load_range_aggregates(),
        )
    )


def build_period_manifest(table_df: DataFrame, period: Column) -> DataFrame:
    """Summarize rows, trades, unconverted notional and data files per ``period``. ``table_df`` must be a plain scan."""
    return (
        table_df.select(
            period.alias("period"),
            "trade_id",
            "notional",
            F.input_file_name().alias("file"),
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_id").alias("trades"),
            total_notional().alias("notional"),
            F.count_distinct("file").alias("data_files"),
        )
    )
