"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted bit by bit. Every bit prefix has a context tree over the preceding bytes, and each
node holds a Krichevsky-Trofimov (KT) estimate of the next bit. A node mixes its estimate with its child's,
weighted by their likelihood on the training text, so all depths contribute and no fixed order is needed.

The weights depend only on counts, not on text order, so the model is a distributed aggregation over the
corpus and is never collected in full. The subtrees under each two-byte context suffix are weighted
independently, and only the top two levels, of at most 65,535 nodes, are weighted on the driver.

A *gram* is an integer that packs the context bytes, oldest first, followed by the next byte. A *node*
packs the context bytes, a sentinel 1 bit and the bit prefix.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesieve.operators.skew import get_salt_bucket_count

# Depth at which the trees are partitioned across tasks.
SPLIT_DEPTH = 2

_LOG_HALF = math.log(0.5)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


@dataclass(frozen=True)
class _Level:
    """The ``nodes`` and bit counts at one depth. ``below`` is the children's log probability, or None at leaves."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None

    @classmethod
    def summing(
        cls, nodes: np.ndarray, *columns: np.ndarray | None
    ) -> tuple["_Level", np.ndarray]:
        """Sum ``columns`` by node, and return the resulting level and each input node's index in it."""
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        return (
            cls(
                unique_nodes,
                *(
                    None if column is None else np.bincount(inverse, column)
                    for column in columns
                )
            ),
            inverse,
        )

    @property
    def chance_of_one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability of its training bits, and the weight of its KT estimate."""
        kt_log_prob = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        kt_log_prob -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        if self.below is None:
            return kt_log_prob, np.ones(len(kt_log_prob))
        log_sum = np.logaddexp(kt_log_prob, self.below)
        return log_sum + _LOG_HALF, np.exp(kt_log_prob - log_sum)


def _mix_paths(
    level: _Level, indices: np.ndarray, depths: range
) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Mix estimates bottom-up through ``depths``, along the paths that start at ``indices`` of ``level``.

    Returns the next level up, and an intercept and a slope per path. A path's probability of a 1 is
    ``intercept + slope * p``, where ``p`` is the probability from the deeper levels.
    """
    intercept = np.zeros(len(indices))
    slope = np.ones(len(indices))
    for depth in depths:
        log_probs, weights = level.weigh()
        intercept = (weights * level.chance_of_one)[indices] + (
            1 - weights[indices]
        ) * intercept
        slope = (1 - weights[indices]) * slope
        level, parents = _Level.summing(
            level.nodes & (256**depth - 1), level.zeros, level.ones, log_probs
        )
        indices = parents[indices]
    return level, intercept, slope


def _node_and_next_bit(
    grams: np.ndarray, known_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each gram's leaf node after ``known_bits`` bits of its last byte, and the next bit."""
    with_sentinel = (grams & 255) | 256
    return (grams >> 8 << 8) | (with_sentinel >> (8 - known_bits)), (
        with_sentinel >> (7 - known_bits)
    ) & 1


def _evaluate_subtrees(
    partition: pa.Table, depth: int, known_bits: int
) -> tuple[_Level, np.ndarray]:
    """Return a partition's partial sums for the level above the split, and its probability of a 1 for each gram."""
    counts = partition["count"].to_numpy()
    nodes, bits = _node_and_next_bit(partition["gram"].to_numpy(), known_bits)
    leaves, leaf_indices = _Level.summing(
        nodes, counts * (1 - bits), counts * bits, None
    )
    return _mix_paths(leaves, leaf_indices, range(depth, SPLIT_DEPTH - 1, -1))[:2]


def _upper_tree_terms(totals: pa.Table) -> np.ndarray:
    """Return the :func:`_mix_paths` intercept and slope from every possible node just above the split to the root.

    Nodes missing from ``totals`` are not on any gram's path.
    """
    level = _Level(*(column.to_numpy() for column in totals.columns))
    terms = np.zeros((2, 256**SPLIT_DEPTH))
    terms[:, level.nodes] = _mix_paths(
        level, np.arange(len(totals)), range(SPLIT_DEPTH - 1, -1, -1)
    )[1:]
    return terms


def gram_probabilities(counts: DataFrame, depth: int, num_partitions: int) -> DataFrame:
    """Compute ``(gram, log10_probability)`` from distinct ``(gram, count)`` rows with ``depth`` bytes of context.

    The probability is that of the gram's last byte given its context. Grams with a count of 0 are scored
    but do not affect the model. The subtrees are hash-partitioned into ``num_partitions`` groups.
    """

    def summarize_partition(partition: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(vars(_evaluate_subtrees(partition, depth, known_bits)[0]))
            for known_bits in range(8)
        )

    context_suffix = F.shiftright("gram", 8) % 256**SPLIT_DEPTH
    keyed_counts = counts.withColumn(
        "part", F.pmod(F.xxhash64(context_suffix), num_partitions).cast("int")
    )
    subtrees = keyed_counts.repartitionById(
        min(num_partitions, get_salt_bucket_count(counts)), "part"
    ).groupBy("part")
    summaries = subtrees.applyInArrow(
        summarize_partition, "nodes long, zeros double, ones double, below double"
    )
    terms = _upper_tree_terms(
        summaries.groupBy("nodes").sum("zeros", "ones", "below").toArrow()
    )

    def score_partition(partition: pa.Table) -> pa.Table:
        log10_probs = np.zeros(len(partition))
        for known_bits in range(8):
            nodes, bits = _node_and_next_bit(partition["gram"].to_numpy(), known_bits)
            intercept, slope = terms[:, nodes % 256**SPLIT_DEPTH]
            prob_one = (
                intercept + slope * _evaluate_subtrees(partition, depth, known_bits)[1]
            )
            log10_probs += np.log10(np.where(bits, prob_one, 1 - prob_one))
        return pa.table({"gram": partition["gram"], "log10_probability": log10_probs})

    return subtrees.applyInArrow(score_partition, "gram long, log10_probability double")
