"""The maintenance job that marks matured trades as expired in the valid trades table."""

from datetime import datetime

from tradesieve.operators.facts import is_due_to_expire, mark_expired
from tradesieve.sources.store import Store
from tradesieve.sources.tables import RowUpdate


def build_expiry_update(run_time: datetime) -> RowUpdate:
    """Build the update that sets ``EXPIRED`` on trades that matured before the run date."""
    return RowUpdate(
        is_due_to_expire(run_time), lambda trades: mark_expired(trades, run_time)
    )


def expire_trades(store: Store, run_time: datetime) -> None:
    """Apply :func:`build_expiry_update` to the valid trades table. Costs one filtered scan if no trade is due."""
    store.valid_trades.update(build_expiry_update(run_time))
