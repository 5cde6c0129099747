"""Refresh the summary tables that the status dashboard reads."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tradesieve.reports.dashboard import build_panels
from tradesieve.sources.store import Store


def refresh_dashboard(store: Store) -> dict[str, DataFrame]:
    """Write every panel under ``dashboard/`` and return the stored panels by name.

    All panels are computed from the same versions of the two fact tables, as concurrent Spark jobs.
    """
    panels = build_panels(store.valid_trades.read(), store.rejections.read())

    def publish_panel(name: str) -> DataFrame:
        table = store.table(f"dashboard/{name}", panels[name].schema)
        table.replace(panels[name])
        return table.read()

    with ThreadPoolExecutor(len(panels)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(store.spark)(publish_panel), name
            )
            for name in panels
        }
        return {name: future.result() for name, future in futures.items()}
