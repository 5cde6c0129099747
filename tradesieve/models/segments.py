"""Cluster counterparties into peer groups by the mix of instruments they trade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.session import checkpoint_dataframe

Centroids = dict[int, list[float]]


def build_instrument_profiles(
    trades: DataFrame, instruments: Sequence[str], min_trades: int
) -> DataFrame:
    """Compute the ``shares`` of trades by instrument for each counterparty with at least ``min_trades``."""
    instrument_type = F.col("instrument_type")
    return (
        trades.filter(
            F.col("counterparty").isNotNull() & instrument_type.isin(list(instruments))
        )
        .groupBy("counterparty")
        .agg(
            F.count("*").alias("trades"),
            F.array(
                *(
                    F.count_if(instrument_type == name) / F.count("*")
                    for name in instruments
                )
            ).alias("shares"),
        )
        .filter(F.col("trades") >= min_trades)
    )


def _compute_centroids(
    profiles: DataFrame, segment: Column, dimensions: int
) -> Centroids:
    """Compute the mean profile of each segment. Decimal sums make the result independent of row order."""
    means = (
        F.avg(F.col("shares")[index].cast("decimal(10,9)")).cast("double")
        for index in range(dimensions)
    )
    return dict(profiles.groupBy(segment).agg(F.array(*means)).collect())


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"power(shares[{index}] - {share!r}D, 2)"
            for index, share in enumerate(centroid)
        )

    candidates = (
        f"struct({distance_sql(centroid)} AS distance, {segment_id}L AS segment)"
        for segment_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).segment")


def cluster_counterparties(
    trades: DataFrame,
    instruments: Sequence[str] = schema.INSTRUMENTS,
    min_trades: int = 5,
) -> DataFrame:
    """Assign each counterparty a ``segment`` id using k-means, with up to one segment per instrument.

    Segments are initialised by most traded instrument, so no random seed is needed. No iteration can increase
    the within-cluster variance, so the result is at least as compact as that grouping. Iteration stops when
    it produces no new centroids, at which point every counterparty is assigned to its nearest centroid.
    """
    profiles = checkpoint_dataframe(
        build_instrument_profiles(trades, instruments, min_trades)
    )
    segment = F.array_position("shares", F.array_max("shares"))
    seen_centroids: list[Centroids] = [{}]
    while (
        centroids := _compute_centroids(profiles, segment, len(instruments))
    ) not in seen_centroids:
        seen_centroids.append(centroids)
        segment = _nearest_centroid(centroids)
    return profiles.select("counterparty", "trades", segment.alias("segment"))
