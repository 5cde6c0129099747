"""Results must not change when shuffle output is lost and recomputed."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, random_text
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    collect_with_shuffle_loss,
    session_settings,
)
from tradesieve.llm.lm_scoring import score_documents
from tradesieve.llm.suffix_dedup import remove_repeated_substrings


def scores(docs):
    return score_documents(docs, F.lit(True), block_bytes=3000)


@pytest.mark.parametrize(
    "operator", [scores, partial(remove_repeated_substrings, window_bytes=30)]
)
def test_results_are_unchanged_after_shuffle_loss(spark, operator):
    rng = random.Random(1)
    passages = [random_text(rng, 10) for _ in range(30)]
    docs = make_documents_df(
        spark, [" ".join(rng.choices(passages, k=3)) for _ in range(30)]
    )
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "2"}
    ):
        result_df = operator(docs).drop("spans")
        assert to_multiset(collect_with_shuffle_loss(spark, result_df)) == to_multiset(
            result_df
        )
