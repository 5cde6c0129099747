"""Precedence rules for messages about the same trade.

Messages are ranked by highest version, then latest event time, then latest load time. The remaining
columns are only tiebreakers that make the order deterministic. Null is greater than any value.

Unversioned messages cannot be compared with versioned ones and are ranked separately. A trade therefore
has up to two groups of messages, versioned and unversioned, each with its own top-ranked message.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesieve import schema

# Messages from different loads never tie on both timestamps, so these columns fully order them within a version.
CROSS_LOAD_ORDER_COLUMNS = ("event_timestamp", "loaded_at")
_RECENCY_COLUMNS = (*CROSS_LOAD_ORDER_COLUMNS, "source_file_name")
VERSION_TIEBREAK_COLUMNS = (
    *_RECENCY_COLUMNS,
    *schema.TRADE_TERM_COLUMNS,
    "status",
    "source_system",
)

# The minimal columns needed to rank a message against those of a later load.
PRECEDENCE_SCHEMA = schema.build_schema(
    *(
        schema.MESSAGE[name]
        for name in ("trade_id", "version", *CROSS_LOAD_ORDER_COLUMNS)
    )
)


def is_unversioned() -> Column:
    """Check whether a message has a null version."""
    return F.col("version").isNull()


def has_complete_key() -> Column:
    """Check whether both ``trade_id`` and ``version`` are non-null."""
    return F.col("trade_id").isNotNull() & F.col("version").isNotNull()


def recency_order() -> list[Column]:
    """Return a descending sort order on event time, load time and source file name only."""
    return [F.desc_nulls_first(name) for name in _RECENCY_COLUMNS]


def precedence_order(by: Sequence[str] = VERSION_TIEBREAK_COLUMNS) -> list[Column]:
    """Return the sort order for a trade's messages: highest precedence first, unversioned messages last."""
    return [F.desc_nulls_last("version"), *(F.desc_nulls_first(name) for name in by)]


def pack_by_precedence(
    *extra_columns: str, by: Sequence[str] = VERSION_TIEBREAK_COLUMNS
) -> Column:
    """Pack a message into a struct that sorts by precedence, so ``max`` finds a group's top-ranked message.

    The struct holds the version and the ``by`` columns under their original names, followed by ``extra_columns``.
    By default this covers every message column except ``trade_id``.
    """
    fields = [
        "version",
        *(f"{name} IS NULL AS no_{name}, {name}" for name in by),
        *extra_columns,
    ]
    return F.expr(f"struct({', '.join(fields)})")


def unpacked_columns(struct_column: str) -> list[str]:
    """Return the column names to select to rebuild a message from ``trade_id`` and the packed ``struct_column``."""
    return [
        "trade_id",
        *(f"{struct_column}.{name}" for name in schema.MESSAGE.names[1:]),
    ]
