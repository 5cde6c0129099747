"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

import tradesieve
from tradesieve import schema
from tradesieve.errors import DataQualityError
from tradesieve.functions.clock import utc_now
from tradesieve.functions.rules import trade_rules
from tradesieve.operators.classification import classify
from tradesieve.operators.staging import stage_messages
from tradesieve.plans import (
    backout,
    daily,
    daily_increment,
    dashboard,
    expiry,
    incremental,
    layout,
    load,
    marts,
    quality,
    repair,
    retention,
)
from tradesieve.queries.catalogue import get_library_queries
from tradesieve.reports import alerts
from tradesieve.session import build_session
from tradesieve.sources.store import Store
from tradesieve.streaming import audit, feed, ingest, trades
from tradesieve.streaming.runner import read_table_stream

Options = argparse.Namespace

# The job completed but found data quality issues. Unlike a crash (exit code 1), retrying will not help.
EXIT_DATA_QUALITY_FAILURE = 3

# Only these commands may create a store. The others fail, so a mistyped path is not mistaken for a healthy store.
STORE_CREATING_COMMANDS = ("daily", "daily-increment", "load", "watch", "merge")

MAX_DISPLAY_ROWS = 200

RULE_STREAMS = {
    "valid-trades": trades.maintain_valid_trades,
    "active-notional": trades.maintain_active_notional,
    "rejection-log": audit.maintain_rejection_log,
    "verdicts": audit.answer_arrivals,
}
FEED_STREAMS = {"resends": feed.drop_resends, "bursts": feed.track_bursts}


def iso_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if ``text`` has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def alias_pair(text: str) -> tuple[str, str]:
    """Parse ``KEY=FIELD`` into a ``(key, field)`` tuple."""
    key, field = text.rsplit("=", 1)
    return key, field


ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "drop_folder": {"help": "folder of JSON-lines files, or one such file"},
    "batch": {"help": "Parquet dataset of typed messages"},
    "target": {"help": "new folder to write into"},
    "statement": {
        "help": f"Spark SQL over the views {', '.join(marts.VIEWS.values())}"
    },
    "stream": {"choices": [*RULE_STREAMS, *FEED_STREAMS, "alerts"]},
    "query": {
        "choices": sorted(get_library_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of exported Parquet datasets"},
    "aliases": {
        "type": alias_pair,
        "nargs": "+",
        "metavar": "KEY=FIELD",
        "help": "a new payload key and its field",
    },
    "--move-to": {
        "type": load.Shelves.under,
        "help": "folder whose processed/ and quarantine/ get settled files",
    },
    "--percent": {
        "type": float,
        "default": alerts.RATIO_LIMIT_PERCENT,
        "help": "limit (default: %(default)s)",
    },
    "--file-bytes": {
        "type": int,
        "default": layout.TARGET_FILE_BYTES,
        "help": "target size (default: %(default)s)",
    },
    "--at": {
        "type": iso_time,
        "help": "run time in ISO format, UTC (default: now); reuse it to restart a run",
    },
    "--currencies": {
        "nargs": "+",
        "default": schema.CURRENCIES,
        "metavar": "CODE",
        "help": "the allowed currencies",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a value that cannot be typed",
    },
    "--gate": {
        "action": "store_true",
        "help": "write the fact tables only if all checks pass",
    },
    "--years": {
        "type": int,
        "default": 1,
        "help": "retention period (default: %(default)s)",
    },
    "--window": {
        "type": int,
        "default": alerts.ALERT_WINDOW_MINUTES,
        "help": "minutes (default: %(default)s)",
    },
    "--threshold": {
        "type": int,
        "default": alerts.ALERT_THRESHOLD,
        "help": "entries (default: %(default)s)",
    },
    "--interval": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--output": {
        "help": f"new folder for the whole result as Parquet; without it {MAX_DISPLAY_ROWS} rows are printed"
    },
}


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _daily(store: Store, options: Options) -> None:
    """Load new files, build and validate both fact tables, and expire matured trades."""
    rules = trade_rules(options.currencies)
    settings = {
        "strict": options.strict,
        "gate": options.gate,
        "shelves": options.move_to,
    }
    daily.run_daily(
        store, options.drop_folder, options.at, rules, **settings
    ).raise_if_failed()


def _daily_increment(store: Store, options: Options) -> None:
    """Load new files, update and validate the affected trades, and record the changes."""
    rules = trade_rules(options.currencies)
    settings = {"strict": options.strict, "shelves": options.move_to}
    daily_increment.run_daily_increment(
        store, options.drop_folder, options.at, rules, **settings
    ).raise_if_failed()


def _load(store: Store, options: Options) -> None:
    """Load new files into the landing table and quarantine malformed ones."""
    result = load.load_files(
        store, options.drop_folder, options.at, shelves=options.move_to
    )
    print(f"loaded {result.rows_loaded} row(s) from {result.files_loaded} file(s)")
    result.raise_if_failed()


def _salvage(store: Store, options: Options) -> None:
    """Split quarantined files into lines to resend and lines to repair."""
    _write_or_show(
        load.salvage_quarantined(store, options.drop_folder, options.target)
        .groupBy("verdict")
        .count()
    )


def _build(store: Store, options: Options) -> None:
    """Rebuild the valid trades table and log new rejections from the full landing table."""
    marts.build_marts(
        store, options.at, trade_rules(options.currencies), options.strict
    )


def _increment(store: Store, options: Options) -> None:
    """Update both fact tables from the messages loaded since the last incremental run."""
    marts.stage_landed(store, options.strict)
    incremental.run_increment(store, options.at, trade_rules(options.currencies))


def _merge(store: Store, options: Options) -> None:
    """Upsert a batch of typed messages into the valid trades table."""
    batch_df = store.spark.read.schema(schema.MESSAGE).parquet(options.batch)
    incremental.merge_messages(
        store, batch_df, options.at, trade_rules(options.currencies)
    )


def _backfill(store: Store, options: Options) -> None:
    """Backfill the rejection log from the full landing table, as daily runs would have built it."""
    marts.backfill_log(
        store, marts.stage_landed(store), trade_rules(options.currencies)
    )


def _back_out(store: Store, options: Options) -> None:
    """Rebuild the valid trades table, excluding files whose messages are mostly invalid."""
    rules = trade_rules(options.currencies)
    _write_or_show(
        backout.back_out_bad_batches(
            store, marts.stage_landed(store), options.at, rules
        ),
        options.output,
    )


def _repair(store: Store, options: Options) -> None:
    """Apply aliases for renamed payload keys to existing and future messages, and correct the fact tables."""
    rules = trade_rules(options.currencies)
    _write_or_show(
        repair.repair_renamed_keys(store, dict(options.aliases), options.at, rules),
        options.output,
    )


def _check(store: Store, options: Options) -> None:
    """Run the 16 data quality checks on the stored tables."""
    rules = trade_rules(options.currencies)
    report = quality.check_stored(
        store, classify(marts.read_effective_messages(store), rules), options.at, rules
    )
    print(
        f"{len(report.results) - len(report.problems)} of {len(report.results)} checks passed"
    )
    report.raise_if_failed()


def _expire(store: Store, options: Options) -> None:
    """Mark stored trades as expired if they matured before the run date."""
    expiry.expire_trades(store, options.at)


def _archive(store: Store, options: Options) -> None:
    """Move audit entries past the retention period to the archive."""
    retention.archive_rejections(store, options.at, options.years)


def _log(store: Store, options: Options) -> None:
    """Archive old audit entries and log new rejections without modifying the valid trades table."""
    rules = trade_rules(options.currencies)
    retention.log_with_retention(
        store, marts.stage_landed(store), options.at, options.years, rules
    )


def _compact(store: Store, options: Options) -> None:
    """Compact small files left by appends, and sort the live tables by trade within each period."""
    layout.compact_store(store, options.file_bytes)


def _cluster(store: Store, _: Options) -> None:
    """Write a copy of the message history clustered by trade."""
    layout.cluster_history(store, marts.stage_landed(store))


def _alert(store: Store, options: Options) -> None:
    """Fail if the rejection count in the alert window breaches the threshold."""
    if alert := alerts.evaluate_rejection_alert(
        store.rejections.read(), options.at, options.window, options.threshold
    ).first():
        raise DataQualityError(
            [
                f"{alert.rejections} rejections in the {options.window} minutes before {options.at}"
            ]
        )


def _ratio_alert(store: Store, options: Options) -> None:
    """Fail if the latest run's ratio of rejections to valid trades exceeds the limit."""
    latest_run = alerts.compute_latest_run_ratio(
        store.valid_trades.read(), store.rejections.read(), options.percent
    ).first()
    if latest_run and latest_run.triggered:
        summary = f"{latest_run.new_rejections} rejections for {latest_run.valid_trades} valid trades"
        raise DataQualityError([f"the run at {latest_run.run_at} logged {summary}"])


def _dashboard(store: Store, options: Options) -> None:
    """Refresh the dashboard's tables, and print or export them."""
    for name, panel_df in dashboard.refresh_dashboard(store).items():
        print(name)
        _write_or_show(panel_df, options.output and f"{options.output}/{name}")


def _sql(store: Store, options: Options) -> None:
    """Run a SQL statement on the store."""
    marts.register_views(
        store,
        classify(marts.read_effective_messages(store), trade_rules(options.currencies)),
    )
    _write_or_show(store.spark.sql(options.statement), options.output)


def _watch(store: Store, options: Options) -> None:
    """Ingest files continuously as they arrive."""
    query = ingest.ingest_files(
        store, options.drop_folder, interval=options.interval, shelves=options.move_to
    )
    query.awaitTermination()


def _stream(store: Store, options: Options) -> None:
    """Run a streaming query that updates a table from the landing table or, for alerts, the rejection log."""
    stream_name = options.stream
    interval = options.interval
    if stream_name == "verdicts" and options.files_per_batch:
        raise ValueError(
            "verdicts need each load in one batch, so --files-per-batch cannot be used"
        )
    source_df = read_table_stream(
        store.rejections if stream_name == "alerts" else store.landing,
        options.files_per_batch,
    )
    if stream_name == "alerts":
        query = audit.watch_rejections(
            store, source_df, threshold=options.threshold, interval=interval
        )
    elif stream_name in FEED_STREAMS:
        query = FEED_STREAMS[stream_name](
            store, stage_messages(source_df), interval=interval
        )
    else:
        query = RULE_STREAMS[stream_name](
            store,
            stage_messages(source_df),
            rules=trade_rules(options.currencies),
            interval=interval,
        )
    query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of exported datasets."""
    _write_or_show(
        get_library_queries()[options.query](spark, options.data_dir), options.output
    )


COMMANDS: dict[str, tuple[Callable[..., None], Sequence[str]]] = {
    "daily": (
        _daily,
        [
            "drop_folder",
            "store",
            "--at",
            "--currencies",
            "--strict",
            "--gate",
            "--move-to",
        ],
    ),
    "daily-increment": (
        _daily_increment,
        ["drop_folder", "store", "--at", "--currencies", "--strict", "--move-to"],
    ),
    "load": (_load, ["drop_folder", "store", "--at", "--move-to"]),
    "salvage": (_salvage, ["drop_folder", "store", "target"]),
    "build": (_build, ["store", "--at", "--currencies", "--strict"]),
    "increment": (_increment, ["store", "--at", "--currencies", "--strict"]),
    "merge": (_merge, ["batch", "store", "--at", "--currencies"]),
    "backfill": (_backfill, ["store", "--currencies"]),
    "back-out": (_back_out, ["store", "--at", "--currencies", "--output"]),
    "repair": (_repair, ["store", "aliases", "--at", "--currencies", "--output"]),
    "check": (_check, ["store", "--at", "--currencies"]),
    "expire": (_expire, ["store", "--at"]),
    "archive": (_archive, ["store", "--at", "--years"]),
    "log": (_log, ["store", "--at", "--years", "--currencies"]),
    "compact": (_compact, ["store", "--file-bytes"]),
    "cluster": (_cluster, ["store"]),
    "alert": (_alert, ["store", "--at", "--window", "--threshold"]),
    "ratio-alert": (_ratio_alert, ["store", "--percent"]),
    "dashboard": (_dashboard, ["store", "--output"]),
    "sql": (_sql, ["store", "statement", "--currencies", "--output"]),
    "watch": (_watch, ["drop_folder", "store", "--interval", "--move-to"]),
    "stream": (
        _stream,
        [
            "stream",
            "store",
            "--interval",
            "--files-per-batch",
            "--currencies",
            "--threshold",
        ],
    ),
    "query": (_query, ["query", "data_dir", "--output"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradesieve", description=tradesieve.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(handler=handler, at=utc_now())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    requires_existing_store = (
        "store" in options and options.command not in STORE_CREATING_COMMANDS
    )
    if requires_existing_store and not Store(spark, options.store).exists():
        parser.error(f"there is no store at {options.store}")
    try:
        options.handler(
            Store(spark, options.store) if "store" in options else spark, options
        )
    except DataQualityError as error:
        print("FAILED:", *error.problems, sep="\n  ", file=sys.stderr)
        return EXIT_DATA_QUALITY_FAILURE
    return 0
