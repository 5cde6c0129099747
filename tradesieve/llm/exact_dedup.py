"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (``name``).
Adjacent ids are then paired and assigned new ids, level by level, until each text has a single id. Unlike
a hash digest, this id cannot collide: two texts share it only if they are byte-for-byte identical.

The text is shuffled once. Each subsequent level has at most two thirds as many ids as the previous one.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesieve.llm.corpus import prepare_documents
from tradesieve.operators.skew import HotKeys, annotate
from tradesieve.session import ensure_min_partitions, materialize_as_parquet

BLOCK_BYTES = 2048


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Return one row (cell) per block: its index ``place``, the text's ``last`` index, and its bytes as ``value``."""
    data = F.col("data")
    block_indices = F.sequence(F.lit(0), F.col("last"))
    blocks = F.transform(
        block_indices, lambda index: F.substring(data, index * size + 1, size)
    )
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("data"))
        .withColumn(
            "last", F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / size).cast("int")
        )
        .select("doc_id", "last", F.posexplode(blocks).alias("place", "value"))
    )


def _pair_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Build the next level's cells, whose ``value`` is two adjacent ids. An unpaired last id is padded with null."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    parent_indices = (
        F.shiftright(column, 1).alias(column) for column in ("last", "place")
    )
    return cells.groupBy("doc_id", *parent_indices).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value")
    )


def _assign_value_ids(cells: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) built from its hash bucket and its dense rank in that bucket.

    The 2^32 buckets only partition the sort; values are compared directly, so hash collisions are safe.
    Ids depend only on the set of values, so they are deterministic across task retries. For skewed
    buckets, only the distinct values are sorted, and the ids are attached with a salted join.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = F.shiftleft(F.col("bucket").cast("long"), 32) + rank
    cells = cells.withColumn("bucket", F.hash("value"))
    is_hot = HotKeys.find(cells, ["bucket"]).test
    if is_hot is None:
        encoded = cells.withColumn("name", value_id)
    else:
        dictionary = (
            cells.filter(is_hot)
            .select("bucket", "value")
            .distinct()
            .withColumn("name", value_id)
        )
        hot_encoded = HotKeys(["bucket", "value"], is_hot).join(
            cells.filter(is_hot), dictionary
        )
        encoded = (
            cells.filter(~is_hot).withColumn("name", value_id).unionByName(hot_encoded)
        )
    return encoded.select("doc_id", "last", "place", "name")


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``(doc_id, level, name)``, where ``(level, name)`` uniquely identifies a text within these ``docs``."""
    levels = [
        materialize_as_parquet(
            _assign_value_ids(
                _blocks(ensure_min_partitions(prepare_documents(docs)), block_bytes)
            )
        )
    ]
    max_block_index = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_block_index.bit_length()):
        levels.append(
            materialize_as_parquet(
                _assign_value_ids(_pair_adjacent_cells(levels[-1].filter("last > 0")))
            )
        )
    content_ids_by_level = (
        cells.filter("last = 0").select("doc_id", F.lit(level).alias("level"), "name")
        for level, cells in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, content_ids_by_level)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every document, marking the largest id per text as kept.

    Null and empty texts form one group. Texts are compared in full, regardless of length. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored (see
    ``prepare_documents``). An empty table gives an empty result.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = annotate(
        content_ids, ["level", "name"], keep_id=F.max("doc_id"), group_size=F.count("*")
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )
