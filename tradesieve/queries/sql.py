"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from tradesieve import schema
from tradesieve.queries.defaults import MONTH_END

MESSAGE_COLUMNS = ", ".join(schema.MESSAGE.names)
FACT_COLUMNS = MESSAGE_COLUMNS.replace("status", "status AS booking_status")
KEYED_MESSAGES = (
    "(SELECT * FROM trade_messages WHERE trade_id IS NOT NULL AND version IS NOT NULL)"
)
TOTAL_NOTIONAL = "coalesce(sum(notional), 0)::DECIMAL(38, 2)"
HOURLY_TICK = (
    "date_trunc('hour', rejected_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR"
)

WINNER_ORDER_BY = ", ".join(
    f"{name} DESC NULLS FIRST"
    for name in (
        "event_timestamp",
        "loaded_at",
        "source_file_name",
        *schema.PAYLOAD.names[2:-1],
    )
)


def quote_values(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def union_all(selects: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def first_rule_violation(currencies: Sequence[str] = schema.CURRENCIES) -> str:
    """Build an expression for the code of the first validation rule a row fails, or null if all pass."""
    return f"""coalesce(
        if(notional <= 0, '{schema.INVALID_NOTIONAL}', NULL),
        if(currency NOT IN ({quote_values(currencies)}), '{schema.INVALID_CURRENCY}', NULL),
        if(maturity_date < trade_date, '{schema.INVALID_DATES}', NULL),
        if(maturity_date < loaded_at::DATE, '{schema.PAST_MATURITY}', NULL))"""


def classified(
    source: str = "trade_messages",
    partition_by: str = "trade_id",
    currencies: Sequence[str] = schema.CURRENCIES,
) -> str:
    """Build a subquery that adds a disposition to ``source``, ranking rows within the ``partition_by`` columns."""
    return f"""(
        SELECT *, coalesce(
            if(version < max(version) OVER (PARTITION BY {partition_by}), '{schema.LOWER_VERSION}', NULL),
            if(row_number() OVER (PARTITION BY {partition_by}, version ORDER BY {WINNER_ORDER_BY}) > 1,
               '{schema.SUPERSEDED}', NULL),
            {first_rule_violation(currencies)},
            '{schema.VALID_CURRENT}') AS disposition
        FROM {source})"""


def valid_messages(source: str = "trade_messages") -> str:
    """Build a subquery that selects the valid messages from ``source``."""
    return f"(SELECT * EXCLUDE (disposition) FROM {classified(source)} WHERE disposition = '{schema.VALID_CURRENT}')"


def valid_table(source: str = "trade_messages", run_time: datetime = MONTH_END) -> str:
    return f"""(
        SELECT {FACT_COLUMNS},
               if(maturity_date < DATE '{run_time.date()}', 'EXPIRED', 'ACTIVE') AS trade_status,
               TIMESTAMP '{run_time}' AS processed_at
        FROM {valid_messages(source)})"""


def rejection_log_after_runs(run_snapshots: str) -> str:
    """Build a subquery for the rejection log after multiple runs.

    ``run_snapshots`` contains each message once per ``run_time`` at which it is visible.
    """
    return f"""(
        SELECT {FACT_COLUMNS}, disposition AS rejection_reason, run_time AS rejected_at
        FROM {classified(run_snapshots, "run_time, trade_id")}
        WHERE starts_with(disposition, 'REJECTED_')
        QUALIFY trade_id IS NULL OR version IS NULL
             OR run_time = min(run_time) OVER (PARTITION BY trade_id, version, source_file_name))"""


def first_run_time(column: str, run_times: Sequence[datetime]) -> str:
    """Build an expression for the first of ``run_times`` at or after ``column``, defaulting to the last run."""
    branches = "".join(
        f"if({column} <= TIMESTAMP '{time}', TIMESTAMP '{time}', NULL), "
        for time in run_times[:-1]
    )
    return f"coalesce({branches}TIMESTAMP '{run_times[-1]}')"


DAILY_RUN_SNAPSHOTS = """(
    SELECT *, load_day + INTERVAL 1 DAY AS run_time
    FROM trade_messages
    JOIN (SELECT DISTINCT loaded_at::DATE AS load_day FROM trade_messages) ON loaded_at::DATE <= load_day)"""


def load_snapshots(source: str) -> str:
    """Build a subquery that repeats each message per load time (``moment``) of its trade, from its own load on."""
    return f"""(
        SELECT m.*, moment
        FROM {source} AS m
        JOIN (SELECT DISTINCT trade_id, loaded_at AS moment FROM {source}) AS loads
          ON m.trade_id IS NOT DISTINCT FROM loads.trade_id AND m.loaded_at <= moment)"""


def json_string(key: str, document: str = "raw_payload") -> str:
    return f"if(json_type({document}, '$.{key}') = 'VARCHAR', {document} ->> '$.{key}', NULL)"


def payload_value(key: str, *aliases: str) -> str:
    """Build an expression that extracts a payload field and casts it to its schema type."""
    text = (
        "coalesce("
        + ", ".join(f"raw_payload ->> '$.{name}'" for name in (key, *aliases))
        + ")"
    )
    return {
        "string": text,
        "bigint": f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)",
        "decimal(38,2)": f"try_cast({text} AS DECIMAL(38, 2))",
        "decimal(38,6)": f"try_cast({text} AS DECIMAL(38, 6))",
        "date": f"try_strptime({text}, '%Y-%m-%d')::DATE",
        "timestamp_ntz": f"try_cast(regexp_replace({text}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP)",
    }[schema.PAYLOAD[key].dataType.simpleString()]


def staged(source: str = "raw_trades", aliases: Mapping[str, str] | None = None) -> str:
    field_aliases = {
        key: [alias for alias, field in (aliases or {}).items() if field == key]
        for key in schema.PAYLOAD.names
    }
    select_list = ", ".join(
        f"{payload_value(key, *field_aliases[key])} AS {key}" for key in field_aliases
    )
    return f"(SELECT {select_list}, source_file_name, loaded_at FROM {source})"


NON_BLANK_LINES = (
    "(SELECT * FROM incoming_lines WHERE trim(line_text, ' ' || chr(9)) <> '')"
)

VALIDATED_LINES = f"""(
    SELECT *, NOT json_valid(line_text) OR (
        SELECT count(*) > count(DISTINCT fullkey) FROM json_tree(if(json_valid(line_text), line_text, '0'))) AS bad
    FROM {NON_BLANK_LINES})"""

FILE_LINE_STATS = f"""(
    SELECT file_name, arrived_at, count(line_no) AS lines, count(*) FILTER (bad) AS bad_lines,
           min(line_no) FILTER (bad) AS first_bad_line
    FROM incoming_files LEFT JOIN {VALIDATED_LINES} USING (file_name)
    GROUP BY ALL)"""
