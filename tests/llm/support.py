"""Helpers for building synthetic corpora. All prose is generated from random syllables."""

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "é",
    "ñó",
    "ür",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count cuts data key label last level lines name phrase place position row score spans start "
    "term training value word words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "x",
    "\x00",
    "😀 İSTANBUL ΟΔΟΣ\u00a0Straße\u2003e\u0301",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def random_paragraphs(
    rng: random.Random, count: int, words_per_paragraph: int = 12
) -> list[str]:
    return [
        f"{random_text(rng, words_per_paragraph).capitalize()}." for _ in range(count)
    ]


def lowered(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def sha256_hex(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def make_documents_table(texts, ids=None) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark, texts, ids=None):
    return spark.createDataFrame(make_documents_table(texts, ids))


def make_dirty_documents_df(spark, texts):
    """Build a DataFrame of ``texts`` keyed by index, plus rows and columns that must not affect per-id results.

    Adds a duplicate of row 0, a null text for id 1, a row with a null id, and ``CONFLICTING_COLUMN_NAMES``.
    """
    table = make_documents_table(
        [*texts, texts[0], None, texts[0]], [*range(len(texts)), 0, 1, None]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table)


def collect_by_id(df, *columns) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def read_sample_table(data_root, name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def read_sample_texts(data_root, scale: str = "sf0.001") -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_table(data_root, "documents", scale)
    }
