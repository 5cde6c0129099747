"""Back out bad batches from the message history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.precedence import unpacked_columns
from tradesieve.functions.rules import STANDARD_RULES, Rules, passes_rules
from tradesieve.operators.comparison import (
    compare_valid_messages,
    get_changes_by_version,
)
from tradesieve.operators.facts import to_trades
from tradesieve.operators.skew import KeySet
from tradesieve.plans.incremental import (
    get_contenders_at_version,
    resolve_processed_version,
)
from tradesieve.plans.marts import exclude_withdrawn_files
from tradesieve.session import cached, checkpoint_dataframe
from tradesieve.sources.store import Store


def find_bad_batches(
    messages: DataFrame, rules: Rules = STANDARD_RULES, max_invalid_ratio: float = 0.5
) -> DataFrame:
    """Return the files in which the fraction of messages failing validation exceeds ``max_invalid_ratio``."""
    return (
        messages.groupBy("source_file_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~passes_rules(rules)).alias("invalid"),
        )
        .filter(F.col("invalid") > F.col("messages") * max_invalid_ratio)
    )


def back_out_bad_batches(
    store: Store, messages: DataFrame, run_time: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rebuild the valid trades table without the bad batches and return the resulting changes.

    The files stay excluded from all later full and incremental builds. Their rows and log entries are retained.
    """
    withdrawn_files = store.withdrawn_files
    withdrawn_files.append(
        exclude_withdrawn_files(store, find_bad_batches(messages, rules))
    )
    if store.contenders.version:
        store.contenders.replace(
            get_contenders_at_version(store, resolve_processed_version(store))
        )
    flagged = KeySet(withdrawn_files.read(), "source_file_name").flag(
        messages, "withdrawn"
    )
    with cached(
        compare_valid_messages(flagged, F.lit(True), ~F.col("withdrawn"), rules)
    ) as comparison:
        corrected = comparison.filter(F.col("new").isNotNull()).select(
            *unpacked_columns("new")
        )
        store.valid_trades.replace(to_trades(corrected, run_time))
        return checkpoint_dataframe(get_changes_by_version(comparison))
