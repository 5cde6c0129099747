"""Skew-aware window and join operations that stay parallel when one key dominates a table.

A booking system stuck in a loop can put a third of all messages on one trade, and every null id
falls in the same group. Aggregations tolerate this skew because they combine on the map side. Windows and
joins do not: they send all rows of a key to one task. These helpers first detect the *hot* keys and
distribute their rows across tasks, while all other rows use the standard single-shuffle plan.

Both plans are exact. Hot key detection only affects partitioning, never the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradesieve.session import checkpoint_dataframe

# A key is hot if its row count exceeds this share of the average shuffle partition. At most
# partitions / share keys can be hot, which bounds the data collected or broadcast for them.
HOT_SHARE_SETTING = "spark.tradesieve.hotKeyShare"
DEFAULT_HOT_SHARE = 1.0

# Keys with fewer rows than this are never worth splitting across tasks.
HOT_ROWS_SETTING = "spark.tradesieve.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000

BROADCAST_BYTES_SETTING = "spark.tradesieve.broadcastKeyBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SAMPLE_HITS = 20
_INITIAL_KEY_LIMIT = 64
_ROW_OVERHEAD_BYTES = 48

# Keys per 64-bit Bloom filter word: the target (3% false positives) and the limit at which the filter is useless.
_KEYS_PER_WORD = 8
_MAX_KEYS_PER_WORD = 64

SortOrder = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_names = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets a hot key is split into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that can separate identical rows and, unlike a random salt, is stable across retries."""
    return F.spark_partition_id() % get_salt_bucket_count(df)


def repartition_by_shard(df: DataFrame, shard_col: str) -> DataFrame:
    """Give each ``shard_col`` value its own partition. Hash partitioning would let shards collide or be coalesced."""
    return df.repartitionById(get_salt_bucket_count(df), shard_col)


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Groups:
    """Window aggregations over groups that each fit in one task."""

    keys: Sequence[str]

    def annotate(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Add group-level aggregates to each row, partitioning by the keys and any ``within`` columns."""
        window = Window.partitionBy(*self.keys, *within)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def preceding(
        self,
        df: DataFrame,
        order: SortOrder,
        within: Sequence[str] = (),
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add running aggregates over the group's preceding rows in ``order``; null for its first row.

        ``within`` lists additional columns to partition by.
        """
        window = _preceding_rows_window([*self.keys, *within], order)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )


class SkewedGroups(Groups):
    """Equivalent of :class:`Groups` for the few hot keys, whose groups may be arbitrarily large."""

    def annotate(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Aggregate to one row per hot key and broadcast the result to avoid shuffling the input rows.

        ``within`` can produce many subgroups, so hot key detection is rerun on the composite key.
        """
        if within:
            return annotate(df, [*self.keys, *within], **aggregates)
        totals = df.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return join_null_safe(df, F.broadcast(totals), self.keys)

    def preceding(
        self,
        df: DataFrame,
        order: SortOrder,
        within: Sequence[str] = (),
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Range-partition the groups, compute running aggregates per range, and merge in earlier ranges' totals.

        Range boundaries are sampled, so a checkpoint fixes them before they are used twice. Only one group
        can span the boundary with the previous range, so at most one row per range is broadcast.
        """
        keys = [*self.keys, *within]
        range_keys = [*keys, "_range"]
        partitioned = checkpoint_dataframe(
            df.withColumn("_range", deterministic_salt(df))
            .repartitionByRange(get_salt_bucket_count(df), *keys, *order, "_range")
            .withColumn("_range", F.spark_partition_id())
        )
        window = _preceding_rows_window(keys, ["_range"])
        carry = F.struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        prefix_totals = (
            partitioned.groupBy(*range_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                *range_keys,
                F.when(F.count("*").over(window) > 0, carry).alias("_carry"),
            )
            .filter(F.col("_carry").isNotNull())
        )
        partial_results = Groups(range_keys).preceding(
            repartition_by_shard(partitioned, "_range"), order, **aggregates
        )
        return (
            join_null_safe(
                partial_results, F.broadcast(prefix_totals), range_keys, "left"
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_carry")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_range", "_carry")
        )


GroupTransform = Callable[[DataFrame, Groups], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` with too many rows for one task. ``test`` matches them, or is None if there are none."""

    keys: Sequence[str]
    test: Column | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Eagerly estimate group sizes in one job that reads only the key columns and shuffles a sample.

        Estimates are lowered by two standard errors. A second job is needed only if very many keys are hot.
        A single string key is matched by value to allow predicate pushdown. Other keys are matched by hash.
        """
        conf = df.sparkSession.conf
        min_rows = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        max_hot_keys = math.ceil(
            get_salt_bucket_count(df)
            / float(conf.get(HOT_SHARE_SETTING, str(DEFAULT_HOT_SHARE)))
        )
        hit_threshold = min(min_rows, _SAMPLE_HITS)
        fraction = hit_threshold / min_rows
        match_by_value = [dtype for _, dtype in df.select(*keys).dtypes] == ["string"]
        key = F.col(keys[0]) if match_by_value else F.xxhash64(*keys)
        sample_counts = (
            df.select(key.alias("value"))
            .sample(fraction, seed=0)
            .rollup("value")
            .agg(F.grouping("value").alias("is_total"), F.count("*").alias("hits"))
            .filter(F.col("hits") > hit_threshold)
            .withColumn(
                "weight",
                (F.col("hits") - 2 * F.sqrt(F.col("hits") * (1 - fraction)))
                * max_hot_keys,
            )
        )
        top_counts = sample_counts.orderBy(F.desc("is_total"), F.desc("hits")).take(
            1 + _INITIAL_KEY_LIMIT
        )
        hot_values = {
            row.value for row in top_counts[1:] if row.weight > top_counts[0].hits
        }
        if len(hot_values) == _INITIAL_KEY_LIMIT:
            hot_values = {
                row.value
                for row in sample_counts.filter(
                    f"is_total = 0 AND weight > {top_counts[0].hits}"
                ).collect()
            }
        if not hot_values:
            return cls(keys, None)
        is_hot_value = key.isin(sorted(hot_values - {None}))
        return cls(
            keys,
            (
                key.isNull() | is_hot_value
                if None in hot_values
                else key.isNotNull() & is_hot_value
            ),
        )

    def by_group(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        """Apply ``transform`` to non-skewed and hot rows separately, each with the appropriate :class:`Groups`.

        Non-skewed rows are repartitioned by key first, so all steps of ``transform`` share one shuffle.
        """
        if self.test is None:
            return transform(df.repartition(*self.keys), Groups(self.keys))
        non_skewed = transform(
            df.filter(~self.test).repartition(*self.keys), Groups(self.keys)
        )
        return non_skewed.unionByName(
            transform(df.filter(self.test), SkewedGroups(self.keys))
        )

    def join(self, df: DataFrame, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to a ``summary`` with one row per key, salting the hot keys. The join is null-safe."""
        if self.test is None:
            return join_null_safe(df, summary, self.keys, how)
        last_shard = F.when(self.test, get_salt_bucket_count(df) - 1).otherwise(0)
        return join_null_safe(
            df.withColumn(
                "_shard", F.when(self.test, deterministic_salt(df)).otherwise(0)
            ),
            summary.withColumn("_shard", F.explode(F.sequence(F.lit(0), last_shard))),
            [*self.keys, "_shard"],
            how,
        ).drop("_shard")


def by_group(
    df: DataFrame, keys: Sequence[str], transform: GroupTransform
) -> DataFrame:
    """Detect the hot keys in ``df`` and apply :meth:`HotKeys.by_group`."""
    return HotKeys.find(df, keys).by_group(df, transform)


def annotate(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row, as an unordered window would."""
    return by_group(
        df, keys, lambda subset, groups: groups.annotate(subset, **aggregates)
    )


def join_skew_aware(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``df`` and apply :meth:`HotKeys.join`."""
    return HotKeys.find(df, keys).join(df, summary, how)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast(df: DataFrame, size: int) -> bool:
    return size <= _get_broadcast_threshold(df)


def join_broadcast_or_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Eagerly measure ``lookup`` and join ``df`` to it: a broadcast join if it is small, else a salted shuffle join."""
    size = (
        lookup.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if _fits_broadcast(df, size):
        return df.join(F.broadcast(lookup), list(keys))
    return join_skew_aware(df, lookup.dropna(subset=list(keys)), keys)


class KeySet:
    """The distinct ``keys`` of a DataFrame, used to find matching rows in much larger tables.

    An upper bound on its size is computed once from the key columns, including duplicates. A small set is
    broadcast, so the large table is scanned but not shuffled; a larger one uses a salted shuffle join. The
    sizing job also computes ``summary``, an optional extra aggregate over the input.

    A larger set can still be broadcast as a *Bloom filter*, in which each key sets three bits. A row whose bits
    are not all set cannot match and need not be shuffled. The join then removes the false positives.
    """

    def __init__(self, df: DataFrame, *keys: str, summary: Column | None = None):
        self._rows, self._keys = df, keys
        self._values = df.select(*keys).distinct()
        size = F.zeroifnull(
            F.sum(F.octet_length(F.concat_ws(" ", *keys)) + _ROW_OVERHEAD_BYTES)
        )
        self._bytes, row_count, self.summary = df.agg(
            size, F.count("*"), F.lit(summary)
        ).first()
        self.is_small = _fits_broadcast(df, self._bytes)
        word_count = min(
            math.ceil(row_count / _KEYS_PER_WORD),
            _get_broadcast_threshold(df) // _ROW_OVERHEAD_BYTES,
        )
        self._sieve_words = (
            word_count
            if not self.is_small and row_count <= word_count * _MAX_KEYS_PER_WORD
            else 0
        )

    def __bool__(self) -> bool:
        return self._bytes > 0

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (null-safe semi join).

        Rows that pass the Bloom filter are used to prune the set, so its unmatched keys are not shuffled either.
        """
        if not self._sieve_words:
            return (
                self.attach(df, self._values, "left_semi")
                if self
                else df.filter("false")
            )
        candidates = self.sift(df)[1]
        candidate_keys = KeySet(candidates, *self._keys)
        pruned = (
            candidate_keys.pick(self._rows)
            if candidate_keys.is_small
            else candidate_keys.sift(self._rows)[1]
        )
        return candidate_keys.attach(
            candidates, pruned.select(*self._keys).distinct(), "left_semi"
        )

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the definite non-matches and the rows that still need an exact check, without shuffling ``df``."""
        if self.is_small:
            return self.omit(df), df.filter("false")
        if not self._sieve_words:
            return df.filter("false"), df
        word_index, bitmask = self._place_in_sieve()
        joined = df.join(F.broadcast(self._sieve), word_index == F.col("_word"), "left")
        might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.filter(~might_match).drop("_word", "_bits"), joined.filter(
            might_match
        ).drop("_word", "_bits")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set (null-safe anti join)."""
        return self.attach(df, self._values, "left_anti") if self else df

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's key is in the set."""
        return self.attach(
            df, self._values.withColumn(flag_col, F.lit(True)), "left"
        ).fillna({flag_col: False})

    def attach(
        self, df: DataFrame, summary: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a narrow ``summary`` (a few numeric columns) with at most one row per key in the set."""
        if self.is_small:
            return join_null_safe(df, F.broadcast(summary), self._keys, how)
        return join_skew_aware(df, summary, self._keys, how)

    def _place_in_sieve(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and bitmask. Keys are hashed as strings to ignore numeric width."""
        key_hash = F.xxhash64(F.concat_ws(" ", *self._keys))
        positions = (
            F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (46, 52, 58)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        return F.pmod(key_hash, self._sieve_words), first.bitwiseOR(second).bitwiseOR(
            third
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        word_index, bitmask = self._place_in_sieve()
        return checkpoint_dataframe(
            self._rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
