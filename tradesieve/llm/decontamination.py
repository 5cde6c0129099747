"""Detect benchmark text in a training corpus with a positional inverted index, using only Spark expressions.

The index stores the position of every word in the corpus and can be reused across benchmarks. To find a
phrase, the posting lists of its two rarest words are shifted by their offsets in the phrase and
intersected. Only the few remaining candidates are verified against the document text.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct
from tradesieve.llm.corpus import join_on_id, prepare_documents, text_or_empty
from tradesieve.operators.skew import join_broadcast_or_salted
from tradesieve.session import new_scratch_path, materialize_as_parquet

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTING_SCHEMA = "term long, doc_id long, position int"


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only correct for ASCII words."""
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(text: Column) -> Column:
    return F.transform(_split_words(text), _ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with a ``(term, doc_id, position)`` posting for every word of the prepared ``texts``.

    A term is the 64-bit hash of a word. Each file holds whole documents and is sorted by term, so building
    the index needs no shuffle, and very frequent words are spread across all files.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index ``docs`` into the new directory ``path``, which defaults to a shared scratch path."""
        texts = prepare_documents(docs)
        path = path or new_scratch_path(docs.sparkSession, "index")
        words = texts.select(
            "doc_id",
            F.posexplode(_split_words(F.col("text"))).alias("position", "word"),
        )
        postings = words.select(
            F.xxhash64(_ascii_lower(F.col("word"))).alias("term"), "doc_id", "position"
        )
        writer = postings.sortWithinPartitions("term").write.option(
            "parquet.enable.dictionary#term", "false"
        )
        writer.parquet(path, compression="zstd")
        return cls(texts, docs.sparkSession.read.schema(_POSTING_SCHEMA).parquet(path))

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Load the index that :meth:`build` wrote to ``path`` for the same ``docs``."""
        return cls(
            prepare_documents(docs),
            docs.sparkSession.read.schema(_POSTING_SCHEMA).parquet(path),
        )

    def word_counts(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for every document."""
        word_ends = self.postings.selectExpr("doc_id", "position + 1L AS n_words")
        with_defaults = word_ends.unionByName(
            self.texts.selectExpr("doc_id", "0L AS n_words")
        )
        return with_defaults.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's two rarest terms as ``probe``, and the rarest term's ``offset``.

        Phrases containing a word that is not in the index are dropped.
        """
        words = phrases.select(
            "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "word")
        )
        terms = words.withColumn("term", F.xxhash64("word"))
        frequencies = (
            join_broadcast_or_salted(
                self.postings, terms.select("term").distinct(), ["term"]
            )
            .groupBy("term")
            .count()
        )
        ranked = F.sort_array(F.collect_list(F.struct("count", "term", "offset")))
        rarest = F.col("ranked")[0]
        second_rarest = F.coalesce(F.get("ranked", 1), rarest)
        probe = make_struct(
            term=rarest.term,
            other=second_rarest.term,
            gap=second_rarest.offset - rarest.offset,
        )
        return (
            terms.join(frequencies, "term")
            .groupBy("phrase")
            .agg(ranked.alias("ranked"))
            .filter(F.size("ranked") == F.size(F.split("phrase", " ")))
            .select(
                "phrase",
                rarest.offset.alias("offset"),
                probe.alias("probe"),
                F.xxhash64(probe).alias("probe_id"),
            )
        )

    def _candidates(self, plans: DataFrame, slop: int) -> DataFrame:
        """Return ``(doc_id, start, phrase)`` wherever both probe terms occur within ``slop`` of the expected gap.

        Overlapping windows usually share a probe, so its posting lists are read once for all of them.
        """

        def build_shifted_lookup(delta: Column) -> Column:
            return make_struct(
                term=F.col("other"), shift=F.col("gap") + delta, is_rarest=F.lit(False)
            )

        rarest_lookup = make_struct(
            term=F.col("term"), shift=F.lit(0), is_rarest=F.lit(True)
        )
        lookups = F.array_append(
            F.transform(F.sequence(F.lit(-slop), F.lit(slop)), build_shifted_lookup),
            rarest_lookup,
        )
        probe_terms = (
            plans.select("probe_id", "probe.*")
            .distinct()
            .select("probe_id", F.inline(lookups))
        )
        probe_matches = (
            join_broadcast_or_salted(self.postings, probe_terms, ["term"])
            .groupBy(
                "probe_id",
                "doc_id",
                (F.col("position") - F.col("shift")).alias("position"),
            )
            .agg((F.bool_or("is_rarest") & ~F.bool_and("is_rarest")).alias("in_both"))
            .filter("in_both")
        )
        candidates = join_broadcast_or_salted(
            probe_matches, plans.drop("probe"), ["probe_id"]
        )
        return candidates.selectExpr("doc_id", "position - offset AS start", "phrase")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``(doc_id, start, phrase)`` for every occurrence of each ``phrase``.

        Phrases must be tokenized like the index and joined by spaces. ``start`` is a zero-based word position.
        A positive ``slop`` enables proximity search: each word may be up to ``slop`` positions from its
        expected position relative to the phrase's rarest word, so ``start`` can be negative.
        """
        plans = materialize_as_parquet(
            self._plans(phrases.select("phrase").filter("phrase != ''").distinct())
        )
        candidate_set = F.collect_set(F.struct("start", "phrase")).alias("places")
        candidates = self._candidates(plans, slop).groupBy("doc_id").agg(candidate_set)

        def phrase_matches(candidate: Column) -> Column:
            def word_matches(word: Column, offset: Column) -> Column:
                positions = F.sequence(
                    candidate.start + offset - slop, candidate.start + offset + slop
                )
                return F.exists(
                    positions,
                    lambda position: _ascii_lower(F.get("words", position)).eqNullSafe(
                        word
                    ),
                )

            return F.array_min(
                F.transform(F.split(candidate.phrase, " "), word_matches)
            )

        return (
            join_on_id(self.texts, candidates)
            .select(
                "doc_id",
                "places",
                F.explode(F.array(_split_words(F.col("text")))).alias("words"),
            )
            .select("doc_id", F.inline(F.filter("places", phrase_matches)))
        )


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(item_id, phrase)`` for each distinct sliding window of ``window_words`` words in an item.

    An item shorter than the window yields a single phrase.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, window_words))
    )
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return (
        items.select(
            item_id.alias("item_id"), tokenize_words(text_or_empty()).alias("words")
        )
        .select("item_id", F.explode(phrases).alias("phrase"))
        .filter("phrase != ''")
        .distinct()
    )


def detect_contamination(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for every indexed document.

    ``spans`` are the word ranges ``[start, end)`` that match a window of the benchmark ``items``, ``n_hit``
    counts the words they cover, and ``item_ids`` lists the matched items, sorted as strings. A document is
    contaminated if it has hits and they cover at least ``threshold_percent`` of its words.

    Null or empty text has no words, in both documents and items, and text is never truncated. Items that
    share an id are treated as one item, and a null item id becomes the empty string. Documents are
    deduplicated by id, and those with a null id are dropped (see ``prepare_documents``). Other columns are
    ignored. An empty benchmark flags nothing, and an empty corpus gives an empty result.
    """
    windows = materialize_as_parquet(benchmark_windows(items, window_words))
    span = make_struct(
        start=F.col("start"), end=F.col("start") + F.size(F.split("phrase", " "))
    )
    hits = (
        join_broadcast_or_salted(index.search(windows, slop), windows, ["phrase"])
        .groupBy("doc_id")
        .agg(
            F.collect_set(span).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )

    def clamp_span(span: Column) -> Column:
        return make_struct(
            start=F.greatest(span.start, F.lit(0)),
            end=F.least(span.end, F.col("n_words").cast("int")),
        )

    hit_positions = F.array_distinct(
        F.flatten(
            F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
        )
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )
    return (
        index.word_counts()
        .join(hits, "doc_id", "left")
        .withColumn(
            "spans",
            F.sort_array(F.transform(F.coalesce("spans", F.array()), clamp_span)),
        )
        .withColumn("item_ids", F.sort_array(F.coalesce("item_ids", F.array())))
        .withColumn("n_hit", F.size(hit_positions).cast("long"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
            "spans",
            is_contaminated.alias("contaminated"),
        )
    )
