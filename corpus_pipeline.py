"""Convert raw documents to training token ids, removing toxic, repeated, near-duplicate and benchmark text.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. Every stage except the last preserves its input columns, regardless of their names,
and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.llm.bpe import BytePairCodec, encode_documents, tokenizer_path
from tradesieve.llm.corpus import deduplicate_by_id, read_table, exclude_documents
from tradesieve.llm.decontamination import PositionalIndex, detect_contamination
from tradesieve.llm.jaccard_join import jaccard_components
from tradesieve.llm.line_dedup import remove_repeated_lines
from tradesieve.llm.queries import (
    DECISION_SCORE,
    VOCABULARY_FILE,
    fit_folder_toxicity_model,
    token_digests,
)
from tradesieve.session import ensure_min_partitions, materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity model trained on ``sf_dir``. Only text is scored; null is treated as empty."""
    return ensure_min_partitions(docs).filter(
        fit_folder_toxicity_model(spark, sf_dir).score() < DECISION_SCORE
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents that become empty as a result.

    ``n_chars``, if present, is recomputed for modified texts. Texts that were already null or empty are
    kept, as are rows with a null id. Other rows are deduplicated by id.
    """
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts without words never count as duplicates and are kept, as are rows with a null id. Other rows
    are deduplicated by id.
    """
    return exclude_documents(
        deduplicate_by_id(docs),
        jaccard_components(docs).filter("component_id != doc_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by a benchmark n-gram.

    Null and empty texts are kept, as are rows with a null id. Other rows are deduplicated by id.
    """
    report = detect_contamination(
        PositionalIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(
        deduplicate_by_id(docs),
        materialize_as_parquet(report.select("doc_id", "contaminated")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text. Null text has no tokens."""
    encoded_df = encode_documents(
        docs, BytePairCodec(tokenizer_path(VOCABULARY_FILE)), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
