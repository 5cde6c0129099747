import random
import re

import pyarrow as pa
from pyspark.sql import DataFrameWriter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lowered,
    random_text,
    make_dirty_documents_df,
    words,
)
from tests.support import to_multiset, get_executed_plan
from tradesieve.llm.decontamination import PositionalIndex, detect_contamination


def make_benchmark_df(spark, items):
    ids = [item_id for item_id, _ in items]
    texts = pa.array([text for _, text in items], pa.string())
    return spark.createDataFrame(
        pa.table({"item_id": pa.array(ids, pa.int64()), "text": texts, "words": texts})
    )


def reference_tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


def reference_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[start : start + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    result = {}
    for doc_id, text in enumerate(texts):
        tokens = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(matched_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
        )
    return result


def test_finds_all_benchmark_ngram_occurrences(spark, either_plan):
    rng = random.Random(1)
    question = words(rng, 30)
    stopwords = ["the", "of", "and"]
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[10:25])),
        (9, "Two_words"),
        *[
            (None, "ÉCOLE"),
            (3, "the " * 14),
            (4, None),
            (5, " ... "),
            (6, "never seen anywhere"),
        ]
        * 2,
        (7, " ".join(rng.choices(stopwords, k=5))),
    ]
    texts = [
        ", ".join(question).upper(),
        "\n".join(question[:12]),
        " ".join(question[:14] + ["x"] + question[15:]),
        " ".join(question[12:25] + words(rng, 247)),
        " ".join(question[12:25] + words(rng, 248)),
        f"{random_text(rng, 100_000)} {' '.join(question)}",
        *("two-WORDS", "words two", "two", "École", "école", "the " * 12, "the " * 40),
        *(" ".join(rng.choices(stopwords, k=200)) for _ in range(5)),
        *EDGE_CASE_TEXTS,
    ]
    report = detect_contamination(
        PositionalIndex.build(make_dirty_documents_df(spark, texts)),
        make_benchmark_df(spark, items),
    )
    assert collect_by_id(
        report, "n_words", "n_hit", "item_ids", "contaminated"
    ) == reference_contamination(texts, items)


def test_stored_index_supports_phrase_and_proximity_search(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [
            "so red fox runs",
            "red old fox runs",
            "red very old fox runs",
            "runs red",
            "red red",
        ],
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(docs, str(tmp_path / "index"))
    phrase_df = spark.sql("SELECT 'red fox runs' AS phrase")
    assert index.postings.count() == 17
    assert to_multiset(index.search(phrase_df), "doc_id", "start") == {(0, 1): 1}
    assert to_multiset(index.search(phrase_df, slop=1), "doc_id", "start") == {
        (0, 1): 1,
        (1, 1): 1,
    }


def test_uses_only_native_spark_expressions(spark, monkeypatch):
    docs = make_documents_df(spark, ["a b c", "c b a"])
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr(type(docs), "rdd", None)
    report = detect_contamination(
        PositionalIndex.build(docs), make_benchmark_df(spark, [(1, "b c")])
    )
    assert collect_by_id(report, "n_hit") == {0: 2, 1: 0}
    assert plans and not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_executed_plan(report)])
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark_report = detect_contamination(
        PositionalIndex.build(make_documents_df(spark, ["a b"])),
        make_benchmark_df(spark, []),
    )
    assert collect_by_id(
        empty_benchmark_report, "n_words", "n_hit", "contaminated"
    ) == {0: (2, 0, False)}
    assert (
        detect_contamination(
            PositionalIndex.build(make_documents_df(spark, [])),
            make_benchmark_df(spark, [(1, "a")]),
        ).collect()
        == []
    )
