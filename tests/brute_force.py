"""Plain Python reference implementation of the business rules, processing one message and one run at a time."""

from datetime import datetime

from tests.support import to_fact_record
from tradesieve import schema

_PRECEDENCE_COLUMNS = (
    "event_timestamp",
    "loaded_at",
    "source_file_name",
    *schema.PAYLOAD.names[2:-1],
)


def _null_safe_less_than(left, right) -> bool:
    return left is not None and right is not None and left < right


def first_rule_violation(message):
    if message["notional"] is not None and message["notional"] <= 0:
        return schema.INVALID_NOTIONAL
    if message["currency"] not in (None, *schema.CURRENCIES):
        return schema.INVALID_CURRENCY
    if _null_safe_less_than(message["maturity_date"], message["trade_date"]):
        return schema.INVALID_DATES
    if _null_safe_less_than(message["maturity_date"], message["loaded_at"].date()):
        return schema.PAST_MATURITY
    return None


def classify_messages(messages) -> list[str]:
    def precedence_key(index):
        return [
            (1,) if messages[index][name] is None else (0, messages[index][name])
            for name in _PRECEDENCE_COLUMNS
        ]

    def classify(index, message):
        trade_indices = [
            i
            for i in range(len(messages))
            if messages[i]["trade_id"] == message["trade_id"]
        ]
        if any(
            _null_safe_less_than(message["version"], messages[i]["version"])
            for i in trade_indices
        ):
            return schema.LOWER_VERSION
        if index != max(
            (i for i in trade_indices if messages[i]["version"] == message["version"]),
            key=precedence_key,
        ):
            return schema.SUPERSEDED
        return first_rule_violation(message) or schema.VALID_CURRENT

    return [classify(index, message) for index, message in enumerate(messages)]


def get_current_messages(messages):
    return [
        message
        for message, code in zip(messages, classify_messages(messages))
        if code == schema.VALID_CURRENT
    ]


def expected_rejection_log(runs):
    """Return the expected rejection log after ``runs``, given as (run time, messages visible to the run) pairs."""
    log = []
    for run_time, messages in runs:
        logged_keys = {
            tuple(entry[name] for name in schema.LOG_KEY_COLUMNS) for entry in log
        }
        for message, code in zip(messages, classify_messages(messages)):
            key = tuple(message[name] for name in schema.LOG_KEY_COLUMNS)
            if code.startswith(schema.REJECTED_PREFIX) and (
                None in key or key not in logged_keys
            ):
                log.append(
                    to_fact_record(message, rejection_reason=code, rejected_at=run_time)
                )
    return log


def get_incremental_run_inputs(messages, run_times):
    """Pair each run time with all messages loaded so far for trades with a new message since the previous run."""
    runs = []
    for previous_run_time, run_time in zip([datetime.min, *run_times], run_times):
        changed_trade_ids = {
            message["trade_id"]
            for message in messages
            if previous_run_time < message["loaded_at"] <= run_time
        }
        runs.append(
            (
                run_time,
                [
                    message
                    for message in filter_loaded_by(messages, run_time)
                    if message["trade_id"] in changed_trade_ids
                ],
            )
        )
    return runs


def filter_loaded_by(messages, cutoff_time):
    return [message for message in messages if message["loaded_at"] <= cutoff_time]


def filter_complete_keys(records):
    return [
        record
        for record in records
        if record["trade_id"] is not None and record["version"] is not None
    ]
