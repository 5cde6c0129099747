"""Queries for file ingestion and raw JSON in the landing table."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.measures import total_notional
from tradesieve.functions.rules import trade_rules
from tradesieve.operators import facts, files, staging
from tradesieve.plans import layout, load, marts, repair
from tradesieve.queries import sql
from tradesieve.queries.defaults import MONTH_END
from tradesieve.reports import dashboard, profiling
from tradesieve.sources.datasets import get_dataset_path, read_dataset, read_raw_trades
from tradesieve.sources.store import Store

# Exports only include the contents of uncompressed files.
PLAIN_ENDINGS = (".jsonl",)

# Alternate payload keys seen from source systems, mapped to their canonical field names.
KNOWN_ALIASES = {"ccy": "currency", "Notional": "notional"}


def _read_incoming(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "incoming_files"), read_dataset(
        spark, data_dir, "incoming_lines"
    )


def file_load_report(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Append each incoming file's load status to the load history and return the recorded rows."""
    file_listing, lines = _read_incoming(spark, data_dir)
    raw_trades = read_dataset(spark, data_dir, "raw_trades")
    store = Store.scratch(spark)
    load.record_outcomes(
        store,
        files.build_load_report(file_listing, lines, raw_trades, PLAIN_ENDINGS),
        run_time,
    )
    return store.load_history.read().drop("settled_at")


FILE_LOAD_REPORT_SQL = f"""
SELECT file_name, status,
       if(status IN ('LOADED', 'QUARANTINED'), lines, 0) AS rows_parsed,
       if(status = 'LOADED', lines, 0) AS rows_loaded,
       if(status = 'QUARANTINED', bad_lines, 0) AS errors,
       if(status = 'QUARANTINED', first_bad_line, NULL) AS first_error_line
FROM (SELECT *, CASE WHEN NOT ends_with(file_name, '.jsonl') THEN 'IGNORED'
                     WHEN file_name IN (SELECT source_file_name FROM raw_trades) THEN 'ALREADY_LOADED'
                     WHEN bad_lines > 0 THEN 'QUARANTINED'
                     ELSE 'LOADED' END AS status
      FROM {sql.FILE_LINE_STATS})
"""


def salvage_quarantined_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split quarantined files into lines that can be resubmitted and malformed lines that need manual repair."""
    file_listing, lines = _read_incoming(spark, data_dir)
    jsonl_files = file_listing.filter(files.has_suffix(PLAIN_ENDINGS))
    outcomes = files.get_file_outcomes(
        jsonl_files.join(files.summarize_numbered_lines(lines), "file_name")
    )
    return load.write_salvage(
        lines, outcomes, target or Store.scratch(spark).path("salvage")
    )


SALVAGE_QUARANTINED_FILES_SQL = f"""
SELECT file_name, line_no, line_text, if(bad, 'BAD', 'SALVAGED') AS verdict,
       count(*) FILTER (bad) OVER (PARTITION BY file_name) AS file_errors
FROM {sql.VALIDATED_LINES} JOIN incoming_files USING (file_name)
WHERE ends_with(file_name, '.jsonl')
QUALIFY file_errors > 0
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content under a different name."""
    return files.resent_files(*_read_incoming(spark, data_dir))


RESENT_FILES_SQL = f"""
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file_name,
       len(content) AS line_count, arrived_at
FROM (SELECT file_name, list(line_text ORDER BY line_text) AS content FROM {sql.NON_BLANK_LINES} GROUP BY file_name)
JOIN incoming_files USING (file_name)
QUALIFY file_name <> original_file_name
"""


def stage_trades(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw JSON payloads into typed trade messages."""
    return staging.stage_messages(read_raw_trades(spark, data_dir), strict=strict)


STAGE_TRADES_SQL = f"SELECT * FROM {sql.staged()}"


def stage_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be cast to their target type and would fail a strict build."""
    return staging.find_cast_failures(read_raw_trades(spark, data_dir))


STAGE_CAST_FAILURES_SQL = sql.union_all(
    [
        f"""SELECT source_file_name, loaded_at, raw_payload ->> '$.trade_id' AS trade_id,
                   '{key}' AS field, {sql.json_string(key)} AS bad_text
            FROM raw_trades
            WHERE json_type(raw_payload, '$.{key}') <> 'NULL' AND {sql.payload_value(key)} IS NULL"""
        for key in (
            "version",
            "trade_date",
            "maturity_date",
            "notional",
            "price",
            "event_timestamp",
        )
    ]
)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload keys and JSON types by source system, with first and last load times."""
    return profiling.detect_schema_drift(read_raw_trades(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
SELECT *, CASE WHEN field IN ('version', 'notional', 'price') THEN json_type = 'number'
               ELSE field IN ({sql.quote_values(schema.PAYLOAD.names)}) AND json_type = 'string' END AS expected
FROM (SELECT {sql.json_string("source_system")} AS source_system, entry.key AS field,
             CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                  WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
                  ELSE 'number' END AS json_type,
             count(*) AS messages, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM raw_trades, json_each(raw_payload) AS entry
      WHERE json_type(raw_payload) = 'OBJECT'
      GROUP BY ALL)
"""


def partition_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the landing table by load day, overwrite the latest partition and return the manifest."""
    store = Store.scratch(spark)
    layout.overwrite_load_days(store, read_raw_trades(spark, data_dir))
    layout.overwrite_load_days(
        store, layout.read_load_days(store, layout.list_load_days(store)[-1:])
    )
    return profiling.build_landing_manifest(store.landing.read())


PARTITION_LANDING_TABLE_SQL = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS row_count, count(DISTINCT source_file_name) AS source_files,
       count(DISTINCT {sql.json_string("trade_id")}) AS trades,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_trades
GROUP BY ALL
"""


def build_trade_marts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = MONTH_END,
    currencies: tuple[str, ...] = schema.CURRENCIES,
) -> DataFrame:
    """Build and publish all four relations from the landing table and return summary metrics for each."""
    store = Store.scratch(spark)
    store.landing.adopt(get_dataset_path(data_dir, "raw_trades"))
    marts.build_marts(store, run_time, trade_rules(currencies))

    outcome_exprs = {
        "staged": "'ALL'",
        "classified": "disposition",
        "valid": "trade_status",
        "rejected": "rejection_reason",
    }
    published_dfs = (
        spark.sql(
            f"SELECT '{name}' AS relation, {expr} AS outcome, trade_id, notional FROM {marts.VIEWS[name]}"
        )
        for name, expr in outcome_exprs.items()
    )
    return (
        reduce(DataFrame.union, published_dfs)
        .groupBy("relation", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_id").alias("trades"),
            total_notional().alias("notional"),
        )
    )


BUILD_TRADE_MARTS_SQL = f"""
WITH judged AS MATERIALIZED {sql.classified(sql.staged())}
SELECT relation, outcome, count(*) AS row_count, count(DISTINCT trade_id) AS trades, {sql.TOTAL_NOTIONAL} AS notional
FROM (SELECT 'staged' AS relation, 'ALL' AS outcome, trade_id, notional FROM judged
      UNION ALL SELECT 'classified', disposition, trade_id, notional FROM judged
      UNION ALL SELECT 'valid', trade_status, trade_id, notional FROM {sql.valid_table(sql.staged())}
      UNION ALL SELECT 'rejected', disposition, trade_id, notional
                FROM judged WHERE starts_with(disposition, 'REJECTED_'))
GROUP BY ALL
"""


def repair_schema_drift(
    spark: SparkSession,
    data_dir: str,
    aliases: Mapping[str, str] = KNOWN_ALIASES,
    run_time: datetime = MONTH_END,
) -> DataFrame:
    """Build the marts, apply aliases for renamed payload keys and return the resulting changes to valid trades."""
    store = Store.scratch(spark)
    store.landing.adopt(get_dataset_path(data_dir, "raw_trades"))
    marts.build_marts(store, run_time)
    return repair.repair_renamed_keys(store, aliases, run_time)


REPAIR_SCHEMA_DRIFT_SQL = f"""
WITH winners AS (
    SELECT * FROM {sql.classified(sql.staged(aliases=KNOWN_ALIASES))}
    WHERE disposition NOT IN ('REJECTED_LOWER_VERSION', 'SUPERSEDED_SAME_VERSION'))
SELECT n.trade_id, n.version,
       CASE WHEN o.loaded_at IS NULL THEN 'ADDED' WHEN stands THEN 'CORRECTED' ELSE 'REMOVED' END AS change,
       o.currency AS old_currency, o.notional AS old_notional,
       if(stands, n.currency, NULL) AS new_currency, if(stands, n.notional, NULL) AS new_notional, disposition
FROM (SELECT *, disposition = 'VALID_CURRENT' AS stands, row({sql.MESSAGE_COLUMNS}) AS whole FROM winners) AS n
LEFT JOIN (SELECT *, row({sql.MESSAGE_COLUMNS}) AS whole FROM {sql.valid_messages(sql.staged())}) AS o
    ON o.trade_id IS NOT DISTINCT FROM n.trade_id AND o.version IS NOT DISTINCT FROM n.version
WHERE if(stands, o.whole IS DISTINCT FROM n.whole, o.loaded_at IS NOT NULL)
"""


def landing_to_currency_exposure(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_END
) -> DataFrame:
    """Compute active notional by currency directly from raw JSON."""
    return dashboard.compute_currency_exposure(
        facts.valid_trades(stage_trades(spark, data_dir), run_time)
    )


LANDING_TO_CURRENCY_EXPOSURE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY notional DESC, currency) AS place
FROM (SELECT currency, count(*) AS active_trades, {sql.TOTAL_NOTIONAL} AS notional
      FROM {sql.valid_table(sql.staged())}
      WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL
      GROUP BY currency)
"""
