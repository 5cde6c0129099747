"""Byte-pair encoding (BPE) and decoding of documents using the vocabulary in a ``tokenizer.json`` file.

Each word is a doubly linked list of symbols. A priority queue holds candidate merges, lowest rank first,
and entries invalidated by an earlier merge are skipped when popped. Decoding concatenates vocabulary
strings. Only the file's normalizer and pre-tokenizer are run by the ``tokenizers`` package, because they
must match its Unicode tables.

No shuffle is needed. Each task encodes the distinct words of a batch once and caches recent results.
"""

import json
import os
import pickle
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradesieve.llm.corpus import text_or_empty
from tradesieve.llm.texts import Texts, binary_array
from tradesieve.llm.workers import with_memory_release
from tradesieve.session import ensure_min_partitions

# Per-worker cache limits: bytes of text segments and their token ids, then the count and length of cached words.
CACHE_BYTES = 32 * 1024 * 1024
MAX_CACHED_WORDS = 20_000
MAX_CACHED_LENGTH = 48

# Bytes of text encoded at a time. Larger chunks contain more repeated segments to deduplicate.
CHUNK_BYTES = 4 * 1024 * 1024

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Latin and Cyrillic letters, which no Unicode normalization form composes with a preceding letter.
_PLAIN_LETTERS = [
    chr(code_point)
    for code_point in (*range(0x250), *range(0x400, 0x500))
    if chr(code_point).isalpha()
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class MergeTable:
    """BPE merge rules: ``ranks[left][right]`` is an id pair's 1-based rank, and ``products[rank]`` its merged id."""

    def __init__(self, in_order: Sequence[tuple[int, int, int]], vocab_size: int):
        # The extra entry is for the sentinel id -1, which never merges.
        self.ranks = [{} for _ in range(vocab_size + 1)]
        self.products = [None, *(merged_id for _, _, merged_id in in_order)]
        for rank, (left, right, _) in enumerate(in_order, 1):
            self.ranks[left][right] = rank


def merge_symbols(symbols: Iterable[int], merges: MergeTable) -> list[int]:
    """Apply ``merges`` to the token ids of one word, lowest rank first and leftmost first on ties."""
    ranks, merged_ids = merges.ranks, merges.products
    # The sentinel, which is also at index -1, terminates the linked list at both ends.
    symbols = [*symbols, -1]
    size = len(symbols)
    next_index = [*range(1, size + 1)]
    prev_index = [*range(-1, size)]
    # Current merge rank of each symbol and its successor. A queue entry with a different rank is stale.
    pair_ranks = [*map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]), None]
    queue = [rank * size + left for left, rank in enumerate(pair_ranks) if rank]
    heapify(queue)
    while queue:
        rank, left = divmod(heappop(queue), size)
        if pair_ranks[left] != rank:
            continue
        before, right = prev_index[left], next_index[left]
        after = next_index[left] = next_index[right]
        prev_index[after] = left
        merged = symbols[left] = merged_ids[rank]
        symbols[right] = pair_ranks[right] = None
        rank = pair_ranks[before] = ranks[symbols[before]].get(merged)
        if rank:
            heappush(queue, rank * size + before)
        rank = pair_ranks[left] = ranks[merged].get(symbols[after])
        if rank:
            heappush(queue, rank * size + left)
    return [symbol for symbol in symbols[:-1] if symbol is not None]


class ArrowResultCache:
    """LRU cache that applies ``compute`` to arrays of distinct keys, keeping up to ``limit`` bytes of keys and results.

    Keys and results stay in Arrow arrays, so only cache misses are converted to Python objects.
    """

    def __init__(self, compute: Callable[[bytes], bytes], limit: int):
        self._compute, self._limit = compute, limit
        self._keys = self._results = pa.array([], pa.large_binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        keys = keys.cast(pa.large_binary())
        n_cached = len(self._keys)
        request_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        missing_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(
            n_cached, n_cached + len(missing_keys)
        )
        computed = pa.array(
            [*map(self._compute, missing_keys.to_numpy(False))], pa.large_binary()
        )
        all_keys = pa.concat_arrays([self._keys, missing_keys])
        results = pa.concat_arrays([self._results, computed])
        recency_order = np.concatenate(
            [cache_indices, np.flatnonzero(request_indices < 0)]
        )
        # Each entry also takes two 8-byte offsets.
        sizes = Texts.of(all_keys).sizes + Texts.of(results).sizes + 16
        retained_indices = recency_order[np.cumsum(sizes[recency_order]) <= self._limit]
        self._keys, self._results = all_keys.take(retained_indices), results.take(
            retained_indices
        )
        return results.take(cache_indices)


def _safe_split_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which ``texts`` can be split without breaking a word.

    These are text boundaries, the last space before a word, and punctuation or a newline after a word.
    """
    data = texts.data
    is_visible = data > ord(" ")
    is_letter = texts.between("a", "z") | texts.between("A", "Z")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord("\n")) & is_visible[:-1] & (data[:-1] < 0x80)
    is_boundary[1:-1] |= texts.between("!", ".")[1:] & is_letter[:-1]
    spaces = np.flatnonzero((data[:-1] == ord(" ")) & is_visible[1:])
    is_boundary[spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _split_segments(text: str) -> list[str]:
    texts = Texts.of(pa.array([text]))
    return (
        binary_array(texts.data, _safe_split_offsets(texts))
        .cast(pa.string())
        .to_pylist()
    )


def _build_pre_tokenizer(
    spec: str,
) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
    tokenizer = Tokenizer.from_str(spec)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: pre_tokenize(normalize(text))


def _supports_segmentation(spec: str) -> bool:
    """Check that pre-tokenizing a sample text whole and segment by segment produces the same words."""
    sample = "".join(
        f"It{punct}s  a{punct}{punct}\n\n 12 b{punct}\n" for punct in string.punctuation
    )
    pre_tokenize = _build_pre_tokenizer(spec)
    return [word for word, _ in pre_tokenize(sample)] == [
        word for segment in _split_segments(sample) for word, _ in pre_tokenize(segment)
    ]


def _validate_tokenizer_spec(spec: dict, pre_tokenizer_spec: str) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens)
    ]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        unsupported.append("a model other than plain byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    tokens_are_unsplit = all(
        len(_split_segments(token["content"])) == 1 for token in added_tokens
    )
    if not unsupported and not (
        tokens_are_unsplit and _supports_segmentation(pre_tokenizer_spec)
    ):
        unsupported.append(
            "words or added tokens that run on past spaces, marks or line feeds"
        )
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


class BytePairCodec:
    """Byte-level BPE codec with optional end-of-word suffixes. Its size does not depend on the corpus."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = {step: spec[step] for step in ("normalizer", "pre_tokenizer")}
        self._splitter_spec = json.dumps(
            {**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        _validate_tokenizer_spec(spec, self._splitter_spec)
        model = spec["model"]
        vocab = self._ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            max(vocab.values()) + 1,
        )
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._restores_bytes = spec["decoder"] is not None

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_encode_stretches"
        }

    def _encode_word(self, word: str) -> bytes:
        symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        return array(
            "i",
            merge_symbols(
                [symbol for symbol in symbols if symbol is not None], self._merges
            ),
        ).tobytes()

    def _plain_word_reader(self, pre_tokenize: Callable) -> Callable[[str], str | None]:
        """Build a fast path that pre-tokenizes a short run of letters with at most one leading space or newline.

        The pre-tokenizer's output for each letter and prefix is precomputed. Letters and prefixes that it does not
        keep within one word are excluded. For those, and for any other segment, the returned function gives None
        and the caller must fall back to the pre-tokenizer.
        """

        def get_single_word(text: str) -> str | None:
            words = pre_tokenize(text)
            return words[0][0] if len(words) == 1 else None

        def translate(text: str) -> str:
            return text.translate(char_map)

        char_map = {
            ord(letter): word
            for letter in _PLAIN_LETTERS
            if (word := get_single_word(letter))
        }
        samples = {
            letter: f"{letter}a{letter * MAX_CACHED_LENGTH}a"
            for letter in map(chr, char_map)
        }
        letters = "".join(
            letter
            for letter, sample in samples.items()
            if get_single_word(sample) == translate(sample)
        )
        char_map |= {
            ord(prefix): (get_single_word(f"{prefix}a") or "").removesuffix("a")
            for prefix in " \n"
        }
        prefixes = [
            prefix
            for prefix in (" ", "\n", "")
            if letters
            and get_single_word(prefix + letters) == translate(prefix + letters)
        ]
        if not prefixes or any(
            set(token) <= set(f" \n{letters}") for token in self._added
        ):
            return lambda text: None
        is_plain = re.compile(
            f"(?:{'|'.join(prefixes)})[{letters}]{{1,{MAX_CACHED_LENGTH}}}"
        ).fullmatch
        return lambda text: text.translate(char_map) if is_plain(text) else None

    @cached_property
    def _encode_stretches(self) -> ArrowResultCache:
        """Encoder from distinct UTF-8 segments to packed token ids. Built on the worker, where its caches persist."""
        pre_tokenize = _build_pre_tokenizer(self._splitter_spec)
        encode_word_cached = lru_cache(MAX_CACHED_WORDS)(self._encode_word)
        read_plain_word = self._plain_word_reader(pre_tokenize)

        def encode(segment: bytes) -> bytes:
            text = segment.decode(errors="replace")
            if word := read_plain_word(text):
                return self._encode_word(word)
            packed = []
            for part in self._added_pattern.split(text):
                if part in self._added:
                    packed.append(array("i", [self._added[part]]).tobytes())
                    continue
                for word, _ in pre_tokenize(part):
                    packed.append(
                        encode_word_cached(word)
                        if len(word) <= MAX_CACHED_LENGTH
                        else self._encode_word(word)
                    )
            return b"".join(packed)

        return ArrowResultCache(encode, CACHE_BYTES)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text as token ids. Added tokens present in a text are recognized, but none are inserted."""
        split_offsets = _safe_split_offsets(texts)
        segments = binary_array(texts.data, split_offsets).dictionary_encode()
        packed = Texts.of(
            self._encode_stretches(segments.dictionary).take(segments.indices)
        )
        offsets = packed.offsets[np.searchsorted(split_offsets, texts.offsets)] // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), packed.data.view(np.int32)
        )

    @cached_property
    def _strings(self) -> pa.Array:
        """Decoded bytes indexed by token id, with nulls for gaps in the vocabulary."""
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        bytes_by_id = {
            token_id: (
                token.translate(to_latin).encode("latin-1")
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in self._ids.items()
            if token not in self._added
        }
        bytes_by_id.update(
            {token_id: token.encode() for token, token_id in self._added.items()}
        )
        return pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ``ids`` to text, skipping null and out-of-vocabulary ids.

        A byte-level decoder restores the original bytes. Without a decoder, the raw tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class _CodecPickleWrapper:
    """Serializes ``codec`` with its code, which a plain broadcast would omit. Unpickles as the codec itself."""

    def __init__(self, codec: BytePairCodec):
        self._pickled = cloudpickle.dumps(codec)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Encode every row as ``(doc_id, token_ids)``. With ``round_trip``, also add the decoded text as ``decoded``.

    A null or empty text has no tokens, and no text is truncated or padded. Rows with a null or duplicate
    id are encoded like any other. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        _CodecPickleWrapper(codec)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).slices(CHUNK_BYTES):
                ids = broadcast_codec.value.encode(texts)
                decoded = (
                    {"decoded": broadcast_codec.value.decode(ids)} if round_trip else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "token_ids": ids, **decoded}
                )

    texts_df = ensure_min_partitions(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    output_schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return texts_df.mapInArrow(with_memory_release(encode), output_schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``. A null list decodes to an empty string."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        _CodecPickleWrapper(codec)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast_codec.value.decode(batch["token_ids"]),
                }
            )

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return token_ids_df.mapInArrow(decode, "doc_id long, text string")
