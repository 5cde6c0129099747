"""Queries for data quality checks and profiling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.functions.measures import total_notional
from tradesieve.operators import checks
from tradesieve.operators.classification import classify
from tradesieve.plans import quality
from tradesieve.queries import sql
from tradesieve.queries.defaults import MONTH_END
from tradesieve.reports import profiling
from tradesieve.sources.datasets import get_dataset_path, read_messages, read_trades
from tradesieve.sources.store import Store


def quality_check_suite(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = MONTH_END,
    enforce: bool = False,
) -> DataFrame:
    """Run all 16 checks and return the results. Log any failures, then raise if ``enforce`` is set."""
    store = Store.scratch(spark)
    report = quality.check_candidate(
        store, classify(read_messages(spark, data_dir)), run_time
    )
    if enforce:
        report.raise_if_failed()
    return store.check_history.read().drop("checked_at")


def _suite_sql(source: str) -> str:
    not_null_columns = {
        "staged": checks.REQUIRED_FIELDS,
        "classified": ("trade_id", "disposition"),
        "valid": ("trade_id", "trade_status"),
        "rejected": ("rejection_reason",),
    }
    null_count_queries = [
        f"SELECT '{relation}', 'not_null', '{column}', count(*) - count({column}) FROM {relation}"
        for relation, columns in not_null_columns.items()
        for column in columns
    ]
    return f"""
    WITH staged AS (SELECT * FROM {source}),
    classified AS {sql.classified("staged")},
    valid AS {sql.valid_table("staged")},
    rejected AS (SELECT disposition AS rejection_reason FROM classified WHERE starts_with(disposition, 'REJECTED_'))
    SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
    FROM ({sql.union_all(null_count_queries)}
          UNION ALL SELECT 'valid', 'unique', 'trade_id', count(trade_id)
                    FROM (SELECT trade_id FROM valid GROUP BY trade_id HAVING count(*) > 1)
          UNION ALL SELECT 'classified', 'accepted_values', 'disposition', count(DISTINCT disposition) FROM classified
                    WHERE disposition NOT IN (
                        'VALID_CURRENT', 'SUPERSEDED_SAME_VERSION', 'REJECTED_LOWER_VERSION',
                        'REJECTED_INVALID_NOTIONAL', 'REJECTED_INVALID_CURRENCY', 'REJECTED_INVALID_DATES',
                        'REJECTED_PAST_MATURITY')
          UNION ALL SELECT 'valid', 'accepted_values', 'trade_status', count(DISTINCT trade_status) FROM valid
                    WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED')
          UNION ALL SELECT 'valid', 'date_order', 'maturity_date', count(*) FROM valid WHERE maturity_date < trade_date
    ) AS results (relation, check_name, column_name, failures)
    """


QUALITY_CHECK_SUITE_SQL = _suite_sql("trade_messages")


def gated_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Attempt to publish a rebuilt valid table before and after quarantining incomplete messages."""
    messages = read_messages(spark, data_dir)
    store = Store.scratch(spark)
    store.valid_trades.adopt(get_dataset_path(data_dir, "trade_book"))

    def attempt_publish(number: int, candidate_messages: DataFrame) -> DataFrame:
        result = quality.validate_and_publish(store, candidate_messages, run_time)
        counts = {
            "attempt": number,
            "set_aside": quality.get_incomplete_messages_table(store).read().count(),
            "candidate_rows": result.candidate_rows,
            "failed_checks": len(result.checks.problems),
        }
        return store.valid_trades.read().agg(
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            F.lit(result.succeeded).alias("published"),
            F.count("*").alias("visible_rows"),
            total_notional().alias("visible_notional"),
        )

    return attempt_publish(1, messages).union(
        attempt_publish(2, quality.quarantine_incomplete_messages(store, messages))
    )


def _attempt_sql(number: int, source: str) -> str:
    return f"""
    SELECT {number}::BIGINT AS attempt,
           (SELECT count(*) FROM trade_messages) - (SELECT count(*) FROM {source}) AS set_aside,
           count(*) AS candidate_rows,
           (SELECT count(*) FROM ({_suite_sql(source)}) WHERE failures > 0) AS failed_checks,
           {sql.TOTAL_NOTIONAL} AS candidate_notional
    FROM {sql.valid_table(source)}
    """


GATED_PUBLISH_SQL = f"""
WITH complete AS (SELECT * FROM trade_messages WHERE COLUMNS([{sql.quote_values(checks.REQUIRED_FIELDS)}]) IS NOT NULL)
SELECT attempt, set_aside, candidate_rows, failed_checks, failed_checks = 0 AS published,
       coalesce(arg_max(candidate_rows, attempt) FILTER (failed_checks = 0) OVER so_far,
                (SELECT count(*) FROM trade_book)) AS visible_rows,
       coalesce(arg_max(candidate_notional, attempt) FILTER (failed_checks = 0) OVER so_far,
                (SELECT {sql.TOTAL_NOTIONAL} FROM trade_book)) AS visible_notional
FROM ({_attempt_sql(1, "trade_messages")} UNION ALL {_attempt_sql(2, "complete")})
WINDOW so_far AS (ORDER BY attempt)
"""


def missing_field_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each missing required field in each message."""
    failures = checks.get_failing_rows(
        read_messages(spark, data_dir), checks.standard_suite()["staged"]
    )
    return failures.select(
        "column_name",
        "trade_id",
        "version",
        "source_system",
        "event_timestamp",
        "source_file_name",
        "loaded_at",
    )


MISSING_FIELD_ROWS_SQL = sql.union_all(
    [
        f"""SELECT '{column}' AS column_name, trade_id, version, source_system, event_timestamp,
                   source_file_name, loaded_at
            FROM trade_messages WHERE {column} IS NULL"""
        for column in checks.REQUIRED_FIELDS
    ]
)


def trade_book_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each failed check on each trade in the stored valid table."""
    failures = checks.get_failing_rows(
        read_trades(spark, data_dir), checks.standard_suite()["valid"]
    )
    trade_id_count = F.nullifzero(checks.occurrence_column_name("trade_id")).alias(
        "id_rows"
    )
    return failures.select(
        "check_name",
        "trade_id",
        "version",
        "trade_date",
        "maturity_date",
        "trade_status",
        trade_id_count,
    )


TRADE_BOOK_CHECK_FAILURES_SQL = """
WITH counted AS (
    SELECT trade_id, version, trade_date, maturity_date, trade_status,
           if(trade_id IS NULL, NULL, count(*) OVER (PARTITION BY trade_id)) AS id_rows
    FROM trade_book)
SELECT 'not_null' AS check_name, * FROM counted WHERE trade_id IS NULL
UNION ALL SELECT 'unique', * FROM counted WHERE id_rows > 1
UNION ALL SELECT 'accepted_values', * FROM counted WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED')
UNION ALL SELECT 'date_order', * FROM counted WHERE maturity_date < trade_date
"""


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes outside the feed's accepted values, with message counts and first and last load times."""
    return profiling.unaccepted_values(read_messages(spark, data_dir))


UNACCEPTED_VALUES_SQL = sql.union_all(
    [
        f"""SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS messages,
                   min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
            FROM trade_messages WHERE {column} NOT IN ({sql.quote_values(codes)}) GROUP BY {column}"""
        for column, codes in profiling.ACCEPTED_CODES.items()
    ]
)


def message_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each message field by source system."""
    return profiling.profile_columns(read_messages(spark, data_dir))


MESSAGE_COLUMN_PROFILE_SQL = sql.union_all(
    [
        f"""SELECT source_system, '{column}' AS column_name, count(*) AS messages,
                   count(*) - count({column}) AS null_count,
                   count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
                   count(DISTINCT {column}) AS distinct_count
            FROM trade_messages GROUP BY source_system"""
        for column in profiling.PROFILED_FIELDS
    ]
)


def rule_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and trades for each combination of content rule violations."""
    return profiling.count_rule_overlaps(read_messages(spark, data_dir))


RULE_OVERLAP_COUNTS_SQL = f"""
SELECT (notional <= 0) IS TRUE AS bad_notional,
       (currency NOT IN ({sql.quote_values(profiling.ACCEPTED_CODES["currency"])})) IS TRUE AS bad_currency,
       (maturity_date < trade_date) IS TRUE AS bad_dates,
       (maturity_date < loaded_at::DATE) IS TRUE AS past_maturity,
       count(*) AS messages, count(DISTINCT trade_id) AS trades
FROM trade_messages
GROUP BY ALL
"""
