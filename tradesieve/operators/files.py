"""Validate incoming files line by line. Each file is loaded in full or not at all."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesieve import schema
from tradesieve.functions.payload import is_blank
from tradesieve.operators.skew import KeySet, annotate
from tradesieve.operators.staging import with_document
from tradesieve.session import checkpoint_dataframe

_SPLIT_KEYS = ["file_name", "split_start"]


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Return whether ``file_name`` ends with any of ``suffixes`` (case-sensitive)."""
    return reduce(or_, (F.col("file_name").endswith(suffix) for suffix in suffixes))


def strip_byte_order_mark(lines: DataFrame) -> DataFrame:
    """Strip a leading byte order mark (BOM) from line 1 of each file, as a file scan does."""
    has_bom = (F.col("line_no") == 1) & F.col("line_text").startswith("\ufeff")
    return lines.withColumn(
        "line_text",
        F.when(has_bom, F.substr("line_text", F.lit(2))).otherwise(F.col("line_text")),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank`` and ``bad`` flags. A non-blank line is bad unless it is exactly one strict JSON value in UTF-8."""
    return (
        with_document(lines, "line_text")
        .withColumn("blank", is_blank(F.col("line_text")))
        .withColumn(
            "bad",
            ~F.col("blank")
            & (F.col("document").isNull() | ~F.is_valid_utf8("line_text")),
        )
        .drop("document")
    )


def _line_stats_aggregates() -> list[Column]:
    return [
        F.count_if(~F.col("blank")).alias("rows_parsed"),
        F.count_if("bad").alias("errors"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_error_line"),
    ]


def _split_line_offset() -> Column:
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))


def summarize_numbered_lines(lines: DataFrame) -> DataFrame:
    """Return each file's non-blank line count, error count and first error line. Requires a ``line_no`` column."""
    return (
        validate_lines(strip_byte_order_mark(lines))
        .groupBy("file_name")
        .agg(*_line_stats_aggregates())
    )


def summarize_scanned_lines(lines: DataFrame) -> DataFrame:
    """Return the :func:`summarize_numbered_lines` statistics for lines read directly from a file scan.

    A task reads each split in order, which gives positions within the split. Adding the line counts of preceding
    splits converts these to file line numbers. Lines are never shuffled, regardless of file size.
    """
    split_stats = (
        validate_lines(lines.withColumn("line_no", F.monotonically_increasing_id()))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            *_line_stats_aggregates(),
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
        )
    )
    error_line_in_file = (
        F.col("first_error_line") - F.col("first_line") + _split_line_offset() + 1
    )
    return (
        split_stats.withColumn("first_error_line", error_line_in_file)
        .groupBy("file_name")
        .agg(
            F.sum("rows_parsed").alias("rows_parsed"),
            F.sum("errors").alias("errors"),
            F.min("first_error_line").alias("first_error_line"),
        )
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines read directly from a file scan. Each window partition holds at most one split."""
    split_line_counts = lines.groupBy(*_SPLIT_KEYS).agg(F.count("*").alias("lines"))
    line_in_split = F.row_number().over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    )
    return (
        lines.withColumn("position", F.monotonically_increasing_id())
        .join(
            split_line_counts.withColumn("earlier", _split_line_offset()), _SPLIT_KEYS
        )
        .select(
            "file_name",
            (F.col("earlier") + line_in_split).alias("line_no"),
            "line_text",
        )
    )


def get_file_outcomes(
    file_stats: DataFrame, skip_reason: Column | None = None
) -> DataFrame:
    """Derive each file's load outcome from its line statistics, which are null for empty files.

    A non-null ``skip_reason`` overrides the status.
    """
    load_status = F.when(F.col("errors") > 0, schema.QUARANTINED).otherwise(
        schema.LOADED
    )
    was_read = F.col("status").isin(schema.LOADED, schema.QUARANTINED)
    return (
        file_stats.withColumn(
            "status",
            (
                load_status
                if skip_reason is None
                else F.coalesce(skip_reason, load_status)
            ),
        )
        .select(
            "file_name",
            "status",
            F.when(was_read, F.col("rows_parsed")).alias("rows_parsed"),
            F.when(F.col("status") == schema.LOADED, F.col("rows_parsed")).alias(
                "rows_loaded"
            ),
            F.when(was_read, F.col("errors")).alias("errors"),
            F.when(was_read, F.col("first_error_line")).alias("first_error_line"),
        )
        .fillna(0, ["rows_parsed", "rows_loaded", "errors"])
    )


def build_load_report(
    files: DataFrame, lines: DataFrame, landing_df: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Return each listed file's outcome. Files with an unsupported suffix or rows in ``landing_df`` are not parsed."""
    loaded_files = landing_df.select(
        F.col("source_file_name").alias("file_name"), F.lit(True).alias("known")
    ).distinct()
    skip_reason = F.when(~has_suffix(suffixes), schema.IGNORED).when(
        F.col("known"), schema.ALREADY_LOADED
    )
    listed_files = files.join(loaded_files, "file_name", "left")
    files_to_read = listed_files.filter(skip_reason.isNull()).select("file_name")
    lines_to_parse = KeySet(files, "file_name").attach(
        lines, files_to_read, "left_semi"
    )
    return get_file_outcomes(
        listed_files.join(
            summarize_numbered_lines(lines_to_parse), "file_name", "left"
        ),
        skip_reason,
    )


def classify_quarantined_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label each non-blank line of a quarantined file ``SALVAGED`` if it can be resubmitted, otherwise ``BAD``."""
    quarantined_files = checkpoint_dataframe(
        outcomes.filter(F.col("status") == schema.QUARANTINED).selectExpr(
            "file_name", "errors AS file_errors"
        )
    )
    quarantined_lines = KeySet(quarantined_files, "file_name").attach(
        lines, quarantined_files
    )
    line_status = F.when(F.col("bad"), "BAD").otherwise("SALVAGED")
    return (
        validate_lines(strip_byte_order_mark(quarantined_lines))
        .filter(~F.col("blank"))
        .select(
            "file_name",
            "line_no",
            "line_text",
            line_status.alias("verdict"),
            "file_errors",
        )
    )


def resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files whose non-blank lines match those of a file that arrived earlier, ignoring line order.

    Files are fingerprinted by summing 240 bits of each line's SHA-256. The sums ignore order but reflect
    duplicate lines, and they combine on the map side, so a file's text is never collected in one place.
    """
    hash_sums = {
        f"sum_{start}": F.sum(
            F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        )
        for start in (1, 16, 31, 46)
    }
    fingerprints = checkpoint_dataframe(
        lines.filter(~is_blank(F.col("line_text")))
        .select("file_name", F.sha2("line_text", 256).alias("digest"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(hash_sum.alias(name) for name, hash_sum in hash_sums.items()),
        )
        .join(files, "file_name")
    )
    return (
        annotate(
            fingerprints,
            ["line_count", *hash_sums],
            original=F.min(F.struct("arrived_at", "file_name")),
        )
        .filter(F.col("file_name") != F.col("original.file_name"))
        .select(
            "file_name",
            F.col("original.file_name").alias("original_file_name"),
            "line_count",
            "arrived_at",
        )
    )
