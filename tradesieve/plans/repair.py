"""Recover from schema drift caused by a booking system renaming payload keys."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tradesieve import schema
from tradesieve.functions.rules import STANDARD_RULES, Rules
from tradesieve.operators.classification import classify, is_leader
from tradesieve.operators.comparison import find_corrections
from tradesieve.operators.facts import to_messages
from tradesieve.operators.staging import stage_messages
from tradesieve.plans.marts import renamed_keys, stage_landed, write_facts
from tradesieve.session import (
    ensure_min_partitions,
    cached,
    checkpoint_dataframe,
    create_small_dataframe,
)
from tradesieve.sources.store import Store


def repair_renamed_keys(
    store: Store,
    aliases: Mapping[str, str],
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Restage all landing data with ``aliases`` (new key to field name) and return the valid trades that changed.

    The valid trades table is rebuilt and newly detected rejections are logged. Raw payloads and existing
    log entries are unchanged. The aliases are merged with earlier ones and apply to all later runs. An
    interrupted repair is safe to rerun.
    """
    if unknown_fields := set(aliases.values()) - set(schema.PAYLOAD.names):
        raise ValueError(f"messages have no field {', '.join(sorted(unknown_fields))}")
    stage_landed(store)
    landing_df = store.landing.read()
    if landing_df.count() != store.messages.read().count():
        raise ValueError(
            f"{store.root} has messages that did not come from its landing table"
        )

    alias_records = [
        {"alias": alias, "field": field}
        for alias, field in {**renamed_keys(store), **aliases}.items()
    ]
    store.renamed_keys.replace(
        create_small_dataframe(store.spark, alias_records, schema.RENAMED_KEY).coalesce(
            1
        )
    )
    store.messages.replace(
        store.messages.by_partition(
            stage_messages(
                ensure_min_partitions(landing_df), aliases=renamed_keys(store)
            )
        )
    )
    previous_valid_df = to_messages(store.valid_trades.read())
    with cached(classify(stage_landed(store), rules)) as classified_df:
        write_facts(store, classified_df, run_time)
        return checkpoint_dataframe(
            find_corrections(previous_valid_df, classified_df.filter(is_leader()))
        )
