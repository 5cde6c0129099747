"""Queries that run each operator on a full corpus directory, as functions of ``(spark, data_dir)``.

Large outputs such as texts and token lists are returned as digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.llm.bpe import BytePairCodec, encode_documents, tokenizer_path
from tradesieve.llm.chat import format_conversations, parse_turns, extract_training_text
from tradesieve.llm.corpus import binary_labels, in_fold, prepare_documents, read_table
from tradesieve.llm.decontamination import PositionalIndex, detect_contamination
from tradesieve.llm.exact_dedup import exact_duplicates
from tradesieve.llm.jaccard_join import jaccard_components
from tradesieve.llm.line_dedup import remove_repeated_lines
from tradesieve.llm.lm_scoring import score_documents
from tradesieve.llm.quality import score_quality
from tradesieve.llm.suffix_dedup import remove_repeated_substrings
from tradesieve.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"

# Classification threshold: scores at or above this value are predicted as label 1.
DECISION_SCORE = 0.3

# The (held-out fold, number of folds) for each model.
TOXICITY_HELD_OUT = (2, 4)
LANGUAGE_MODEL_HELD_OUT = (1, 5)
QUALITY_HELD_OUT = (0, 5)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    digests = prepare_documents(docs).select(
        "doc_id", _sha256("text").alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove groups of lines that appear earlier in the corpus, returning each text with its removal counts."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _predictions(scores: DataFrame, held_out: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: tuple[int, int]
) -> DataFrame:
    return binary_labels(
        read_table(spark, data_dir, "labels").filter(~in_fold(*held_out)), name
    )


def fit_folder_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_folder_toxicity_model(spark, data_dir),
    )
    return _predictions(scores, TOXICITY_HELD_OUT)


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    labels = _training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return _predictions(
        score_quality(read_table(spark, data_dir, "documents"), labels),
        QUALITY_HELD_OUT,
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest([{'start': start, 'phrase': array_to_string(words[start:start + size - 1], ' ')}
                                      FOR start IN range(1, len(words) - size + 2)], recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item IDs."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
    )


def repeated_substring_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the context tree model and the unigram baseline."""
    held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def token_digests() -> list[Column]:
    """Return the token count and digest columns for the round-trip output of ``encode_documents``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    codec = BytePairCodec(tokenizer_path(VOCABULARY_FILE))
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    )
    return encoded.select("doc_id", *token_digests())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as conversations and return digests of the re-parsed turns and the training text."""
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return (
        format_conversations(turns)
        .withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn(
            "trained", extract_training_text(F.col("formatted"), F.col("loss_spans"))
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _sha256(F.concat_ws("", serialized_turns)).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            _sha256("trained").alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
