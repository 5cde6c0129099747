import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
)
from tradesieve.llm.exact_dedup import exact_duplicates, assign_content_ids


def reference_exact_dedup(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text or "", []).append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_texts_are_duplicates_only_if_all_blocks_match(spark, either_plan):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["aaaa", "aaab"], k=rng.randrange(5)))
        + rng.choice(["", "a"])
        for _ in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "x ", "aaaé", "aaaè", "\x00\x00"]
    result_df = exact_duplicates(make_dirty_documents_df(spark, texts), block_bytes=4)
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == reference_exact_dedup(texts)


def test_long_texts_are_compared_in_full(spark):
    long_text = random_text(random.Random(2), 200_000)
    texts = [long_text + "a", long_text + "b", long_text + "a", long_text]
    result_df = exact_duplicates(make_documents_df(spark, texts), block_bytes=500_000)
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == reference_exact_dedup(texts)


def test_blocks_with_colliding_hashes_get_distinct_content_ids(spark):
    numbers_df = spark.range(300_000).selectExpr("string(id * 7919) AS text")
    buckets_df = (
        numbers_df.selectExpr("text", "hash(binary(text)) AS bucket")
        .groupBy("bucket")
        .agg({"text": "collect_list"})
    )
    colliding_texts = (
        buckets_df.toDF("bucket", "texts").filter("size(texts) > 1").first().texts
    )
    assert len(
        set(
            collect_by_id(
                assign_content_ids(make_documents_df(spark, colliding_texts)), "name"
            ).values()
        )
    ) == len(colliding_texts)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
