"""Corpus table access and the document conventions shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. Row-wise
operators return a result for every row, regardless of its id. Operators that compare documents need the
id to be a unique key, which :func:`prepare_documents` guarantees.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.sources.datasets import get_dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row whose text sorts last. All rows with a null id are kept.

    Checks the id column for duplicates first, to avoid shuffling full rows when ids are already unique.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .to(docs.schema.toNullable())
    )


def prepare_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``(doc_id, text)``, with no nulls or duplicate ids, plus any ``extra_columns``.

    For duplicate ids, the text that sorts last is kept. Rows with a null id are dropped because results
    cannot reference them. Other columns are dropped to avoid name collisions.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items())
    )
    return deduplicate_by_id(rows)


def join_on_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` to narrow ``results`` on ``doc_id``, using a shuffle hash join to avoid sorting the text."""
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``docs`` whose id is not in ``excluded``, preserving the schema."""
    return join_on_id(docs, excluded.select("doc_id"), "left_anti").to(docs.schema)


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` from ``label_column``, keeping only 0 and 1. Conflicting labels resolve to 1."""
    label = F.col(label_column).cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
