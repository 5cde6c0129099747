import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    sha256_hex,
    make_documents_df,
    random_text,
    read_sample_texts,
    make_dirty_documents_df,
)
from tradesieve.llm.bpe import (
    BytePairCodec,
    MergeTable,
    ArrowResultCache,
    decode_documents,
    encode_documents,
    merge_symbols,
    tokenizer_path,
)
from tradesieve.llm.queries import token_round_trips
from tradesieve.llm.texts import Texts

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "'",
        "</w>",
        "aaaa",
        "The",
        "12",
    ),
    *"!.,-$",
    *" \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301\u00adΣİßÉ½²ªǅ世😀\u1100\u1161",
]


@cache
def both(name):
    return BytePairCodec(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_round_trip(name, text):
    ids = both(name)[1].encode(text or "", add_special_tokens=False).ids
    return ids, both(name)[1].decode(ids, skip_special_tokens=False)


def assert_matches_reference(name, texts):
    ids = both(name)[0].encode(Texts.of(pa.array(texts, pa.string())))
    actual = list(zip(ids.to_pylist(), both(name)[0].decode(ids).to_pylist()))
    assert actual == [reference_round_trip(name, text) for text in texts]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_alphabetic_script_characters_match_reference_in_mixed_contexts(name):
    assert_matches_reference(
        name,
        [
            "a{0}B {0}{0}1{0}.{0}'t {0}".format(chr(code_point))
            for code_point in range(0x600)
        ],
    )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_mixed_case_and_script_words_match_reference_after_each_separator(name):
    rng = random.Random(2)
    letters = [
        chr(code_point) for code_point in range(0x500) if chr(code_point).isalpha()
    ]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1000)]
    assert_matches_reference(
        name, [f"{word} {word}\n{word}, {word.title()}'s" for word in words]
    )


def test_cache_retains_only_recent_results():
    computed_keys = []

    def double(key):
        computed_keys.append(key)
        return key * 2

    two_entry_cache = ArrowResultCache(double, limit=40)
    for keys in (
        [b"a", b"b"],
        [],
        [b"c", b"b"],
        [b"b", b"a", b"c"],
        [b"x" * 99],
        [b"x" * 99],
    ):
        assert two_entry_cache(pa.array(keys, pa.binary())).to_pylist() == [
            key * 2 for key in keys
        ]
    assert computed_keys == [b"a", b"b", b"c", b"a", b"x" * 99, b"x" * 99]


def test_stale_merges_are_skipped():
    merges = MergeTable([(2, 3, 23), (1, 2, 12), (1, 1, 11), (11, 23, 1123)], 1124)
    assert merge_symbols([1, 1, 2, 3], merges) == [1123]
    assert merge_symbols([1, 1, 1], merges) == [11, 1]
    assert merge_symbols([], merges) == []


def test_encodes_every_row_without_truncation(spark):
    rng = random.Random(1)
    docs = make_dirty_documents_df(
        spark,
        ["Plain text.", *EDGE_CASE_TEXTS, "ab" * 20_000, random_text(rng, 500) * 200],
    )
    encoded_df = encode_documents(
        docs, BytePairCodec(tokenizer_path(WORD_LEVEL)), round_trip=True
    )
    expected = [
        (row.doc_id, *reference_round_trip(WORD_LEVEL, row.text))
        for row in docs.collect()
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_byte_level_decoding_restores_the_text(spark):
    codec = both(BYTE_LEVEL)[0]
    texts = [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, texts), codec), codec
    )
    assert collect_by_id(decoded_df, "text") == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )


def test_unknown_and_null_ids_are_skipped():
    codec, reference_tokenizer = both(WORD_LEVEL)
    token_ids = pa.array([[320, None, -1, 10**6, 321], None, []], pa.list_(pa.int32()))
    assert codec.decode(token_ids).to_pylist() == [
        reference_tokenizer.decode([320, 321]),
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("original", "changed", "complaint"),
    [
        ('"dropout":null', '"dropout":0.1', "dropout"),
        ("'s|'t", "[a-z]+'s|'t", "run on past"),
    ],
)
def test_rejects_unsupported_models(tmp_path, original, changed, complaint):
    (tmp_path / "other.json").write_text(
        both(WORD_LEVEL)[1].to_str().replace(original, changed)
    )
    with pytest.raises(ValueError, match=complaint):
        BytePairCodec(tokenizer_path("other.json", tmp_path))


def test_sample_corpus_matches_reference(spark, data_root):
    expected = {}
    for doc_id, text in read_sample_texts(data_root).items():
        ids, decoded = reference_round_trip(WORD_LEVEL, text)
        expected[doc_id] = (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(decoded),
        )
    result_df = token_round_trips(spark, data_root / "sf0.001")
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
