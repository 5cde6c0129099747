"""Tests for the corpus CLI. All documents and chat turns are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import collect_by_id, make_documents_table
from tradesieve.llm.bpe import tokenizer_path
from tradesieve.llm.cli import main

TEXTS = ["red fox\nruns far", "red fox\nruns far", "far runs fox red"]


@pytest.fixture
def table(tmp_path):
    """Write one Parquet table that serves as the documents, labels and turns input, and return its path."""
    extra_columns = {
        "toxic": [0, 0, 0],
        "quality": [1, 1, 1],
        "conv_id": [1, 2, 3],
        "turn": [0, 0, 0],
        "role": ["user"] * 3,
    }
    pq.write_table(
        pa.table({**make_documents_table(TEXTS).to_pydict(), **extra_columns}),
        tmp_path / "table.parquet",
    )
    return tmp_path / "table.parquet"


@pytest.fixture
def run(spark, tmp_path, table):
    def run_and_read(command, *options, source=table):
        main([command, *map(str, (source, tmp_path / command, *options))], spark)
        return spark.read.parquet(str(tmp_path / command))

    return run_and_read


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        (["exact-dedup"], "keep_id", [1, 1, 2]),
        (["line-dedup"], "text", [TEXTS[0], "", TEXTS[2]]),
        (["near-dedup", "--shingle-words", 1], "component_id", [0, 0, 0]),
        (
            ["substring-dedup", "--window-bytes", 9],
            "kept",
            [b"", b"", TEXTS[2].encode()],
        ),
        (["language-model", "--training", "conv_id < 3"], "train_tokens", [10, 10, 10]),
    ],
)
def test_options_are_passed_to_operator(run, arguments, column, expected):
    assert collect_by_id(run(*arguments), column) == dict(enumerate(expected))


def test_each_classifier_trains_on_its_own_label_column(run, table):
    assert max(collect_by_id(run("toxicity", table), "score").values()) < 0.1
    assert min(collect_by_id(run("quality", table), "score").values()) > 0.7


def test_contamination_uses_a_stored_index(run, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["Fox runs."]}), tmp_path / "items.parquet"
    )
    assert run("index").count() == 12
    report = run(
        "contamination", tmp_path / "items.parquet", "--index", tmp_path / "index"
    )
    assert collect_by_id(report, "n_hit") == {0: 2, 1: 2, 2: 0}


def test_encode_decode_round_trip(run, tmp_path):
    vocabulary_path = tokenizer_path("byte_bpe_50k.json")
    run("encode", vocabulary_path)
    assert collect_by_id(
        run("decode", vocabulary_path, source=tmp_path / "encode"), "text"
    ) == dict(enumerate(TEXTS))


def test_existing_output_is_not_overwritten(run):
    assert (
        run("chat").filter("conv_id = 3").first().formatted
        == f"<s>[INST]{TEXTS[2]}[/INST]"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("chat")
