"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose holds every pairwise overlap. Two rows
are linked if their similarity is at least the threshold t. Bounds derived from the set sizes determine
which parts of the product can contain a link (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", 2007), and only those parts are computed:

1. A row of size n needs an overlap of t * n. Rows that share fewer shingles with the rest of the corpus
   are pruned, which eliminates most documents. Identical rows are deduplicated.
2. Prefix filtering: linked rows share one of their n - t * n + 1 rarest shingles, their *prefix*.
   Boilerplate is frequent, so it rarely appears in a prefix.
3. Similar rows are grouped into blocks of bounded size. Two blocks are multiplied only if they share a
   prefix shingle in rows of compatible size.
4. Jaccard distance obeys the triangle inequality, so all rows within (1 - t) / 2 of a centroid are linked
   to each other. In a large cluster of near-duplicates these rows form a *core*, whose internal links are
   counted without multiplication.

Each tile of the product is reduced within its task to per-row link counts and a spanning forest, so pairs
are never written out.

Shingles are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct
from tradesieve.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tradesieve.llm.corpus import join_on_id, prepare_documents
from tradesieve.llm.incidence import Incidence
from tradesieve.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    binary_array,
    mix64,
    sizes_to_offsets,
    ranks_within_groups,
)
from tradesieve.llm.workers import release_memory_and_return, with_memory_release
from tradesieve.operators.components import connected_components
from tradesieve.operators.skew import (
    annotate,
    join_skew_aware,
    join_broadcast_or_salted,
    join_null_safe,
    get_salt_bucket_count,
)
from tradesieve.session import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
TILE_ROWS = 1024

# A row uses one slot of a block's capacity per this many shingles.
_SHINGLES_PER_PLACE = 1024

_PROFILE = "doc_id long, n_shingles long, fingerprint binary, anchor long, prefix array<long>, text string"


def _hash_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each ``size``-word shingle. A shorter text forms a single shingle."""
    words = texts.words()
    word_hashes = texts.lowered().hashes(words.starts, words.ends)
    positions = ranks_within_groups(words.counts)
    remaining = np.repeat(words.counts, words.counts) - positions
    shingle_hashes = word_hashes
    for offset in range(1, size):
        shingle_hashes = shingle_hashes * GOLDEN_GAMMA + np.roll(
            word_hashes, -offset
        ) * (remaining > offset)
    is_shingle_start = (remaining >= size) | (positions == 0)
    return mix64(shingle_hashes[is_shingle_start]), words.rows[is_shingle_start]


def _build_incidence_matrix(docs: pa.Table, size: int) -> Incidence:
    keys, rows = [], []
    for chunk, texts in Texts.of(docs["text"]).slices():
        hashes, row_indices = _hash_shingles(texts, size)
        keys.append(hashes)
        rows.append((row_indices + chunk.start).astype(np.int32))
    return Incidence.of(np.concatenate(keys), np.concatenate(rows), len(docs))


def _profile_documents(
    docs: pa.Table, matrix: Incidence, frequencies: np.ndarray, percent: int
) -> pa.Table:
    """Return each document's set size, plus the join inputs if it shares enough shingles to have a link.

    ``anchor`` is the blocking key: the smallest hash among shared shingles not much more frequent than
    the prefix. Near-duplicates usually have the same anchor; documents that only share boilerplate do not.
    """
    sizes = matrix.sizes
    frequency = frequencies[matrix.columns]
    shared_counts = np.bincount(matrix.rows[frequency > 1], minlength=matrix.height)
    min_overlap = -(-percent * sizes // 100)
    is_candidate = (sizes > 0) & (shared_counts >= min_overlap)

    entries = np.flatnonzero(is_candidate[matrix.rows])
    entries = entries[np.lexsort((frequency[entries], matrix.rows[entries]))]
    keys = matrix.keys[matrix.columns[entries]]
    frequency = frequency[entries]
    lengths = sizes[is_candidate]
    prefix_lengths = (sizes - min_overlap + 1)[is_candidate]
    starts = sizes_to_offsets(lengths)[:-1]
    in_prefix = (ranks_within_groups(lengths) < np.repeat(prefix_lengths, lengths)) & (
        frequency > 1
    )
    near_prefix = frequency <= 2 * np.repeat(
        frequency[starts + prefix_lengths - 1], lengths
    )
    anchors = np.minimum.reduceat(
        np.where(near_prefix & (frequency > 1), keys, ~np.uint64(0)), starts
    )
    hash_sums = np.column_stack(
        [np.add.reduceat(keys, starts), np.add.reduceat(mix64(keys), starts)]
    ).ravel()
    prefix_offsets = sizes_to_offsets(
        (shared_counts - min_overlap + 1)[is_candidate]
    ).astype(np.int32)

    candidate_indices = pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "fingerprint": binary_array(
                hash_sums, np.arange(0, len(hash_sums) + 1, 2)
            ).take(candidate_indices),
            "anchor": pa.array(anchors.view(np.int64)).take(candidate_indices),
            "prefix": pa.ListArray.from_arrays(
                prefix_offsets, keys[in_prefix].view(np.int64)
            ).take(candidate_indices),
            "text": pc.if_else(is_candidate, docs["text"].cast(pa.string()), None),
        }
    )


def _assign_blocks(sets: DataFrame, tile_rows: int) -> DataFrame:
    """Cluster sets by core, or by anchor if they have none, and hash-partition each cluster into ``pieces`` blocks."""
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    clusters = annotate(
        sets.withColumn("family", F.coalesce("core", "anchor")),
        ["family", "core"],
        load=F.sum(slots),
    )
    num_blocks = F.ceil(F.col("load") / tile_rows)
    block_index = F.pmod(F.xxhash64("doc_id"), num_blocks)
    block = make_struct(
        load=F.ceil(F.col("load") / num_blocks),
        family=F.col("family"),
        core=F.col("core"),
        piece=block_index,
    )
    return clusters.withColumns({"pieces": num_blocks, "block": block}).drop(
        "family", "load"
    )


def _compute_centroid(block: pa.Table, size: int) -> pa.Table:
    """Return the centroid of a ``block``: the shingles present in more than half of its rows."""
    matrix = _build_incidence_matrix(block, size)
    centroid = matrix.keys[2 * matrix.counts > matrix.height].view(np.int64)
    return (
        block.select(["anchor", "pieces"])
        .slice(0, 1)
        .append_column("centre", pa.array([centroid]))
    )


def _filter_near_centroid(
    batches: Iterator[pa.RecordBatch], size: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose Jaccard distance from their centroid (``centre``) is at most half the maximum link distance."""
    for batch in batches:
        is_near = np.zeros(len(batch), bool)
        for chunk, texts in Texts.of(batch["text"]).slices():
            hashes, row_indices = _hash_shingles(texts, size)
            hashes_by_row = np.split(
                hashes.view(np.int64),
                np.searchsorted(row_indices, np.arange(1, len(texts))),
            )
            for row, (shingles, centroid) in enumerate(
                zip(map(np.unique, hashes_by_row), batch["centre"][chunk]), chunk.start
            ):
                overlap = len(
                    np.intersect1d(shingles, centroid.values, assume_unique=True)
                )
                union_size = len(shingles) + len(centroid) - overlap
                is_near[row] = (
                    200 * (union_size - overlap) <= (100 - percent) * union_size
                )
        yield batch.select(["doc_id", "core"]).filter(is_near)


def _find_core_members(
    candidates: DataFrame, sets: DataFrame, samples: DataFrame, size: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, core)`` for sets near the centroid of a large cluster, estimated from one sample block.

    Edits that change the anchor split a cluster, so each set is tested against the largest cluster whose
    centroid contains its anchor.
    """
    texts = candidates.select("doc_id", "text")
    centroids = materialize_as_parquet(
        join_on_id(texts, samples.select("doc_id", "anchor", "pieces"))
        .groupBy("anchor")
        .applyInArrow(
            lambda block: _compute_centroid(block, size),
            "anchor long, pieces long, centre array<long>",
        )
        .withColumnRenamed("anchor", "core")
    )
    centroid_shingles = centroids.select(
        F.explode("centre").alias("anchor"), F.struct("pieces", "core").alias("offer")
    )
    core_by_anchor = centroid_shingles.groupBy("anchor").agg(
        F.max("offer")["core"].alias("core")
    )
    core_candidates = join_on_id(
        texts,
        join_broadcast_or_salted(
            sets.select("doc_id", "anchor"), core_by_anchor, ["anchor"]
        ),
    )
    filter_batches = with_memory_release(
        partial(_filter_near_centroid, size=size, percent=percent)
    )
    return join_broadcast_or_salted(core_candidates, centroids, ["core"]).mapInArrow(
        filter_batches, "doc_id long, core long"
    )


def _build_row_blocks(
    candidates: DataFrame, size: int, percent: int, tile_rows: int
) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest ``doc_id``, ``copies``, ``block`` and any ``core``."""
    distinct_sets = candidates.groupBy("fingerprint", "anchor", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.lit(None).cast("long").alias("core"),
    )
    sets = materialize_as_parquet(_assign_blocks(distinct_sets, tile_rows))
    samples = sets.filter("pieces > 1 AND block.piece = 0")
    if samples.isEmpty():
        return sets
    core_members = materialize_as_parquet(
        _find_core_members(candidates, sets, samples, size, percent)
    )
    return materialize_as_parquet(
        _assign_blocks(
            sets.drop("core").join(core_members, "doc_id", "left"), tile_rows
        )
    )


def _candidate_block_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Return the ``(host, guest)`` block pairs that can contain a link, with the larger block as ``host``.

    Each host is first joined to the distinct cores of a shingle, so pairs within a core are never generated.
    """
    size_bounds = (
        rows.select("block", "n_shingles", F.explode("prefix").alias("shingle"))
        .groupBy("shingle", "block")
        .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    )
    right_blocks = materialize_as_parquet(
        annotate(
            materialize_as_parquet(size_bounds), ["shingle"], blocks=F.count("*")
        ).filter("blocks > 1")
    ).selectExpr("shingle", "block.core", "block AS guest", "least", "most")
    left_blocks = (
        right_blocks.toDF("shingle", "own_core", "host", "host_least", "host_most")
        .join(right_blocks.select("shingle", "core").distinct(), "shingle")
        .filter("(core = own_core) IS NOT TRUE")
    )
    return (
        join_null_safe(left_blocks, right_blocks, ["shingle", "core"])
        .filter(
            f"host > guest AND 100 * host_most >= {percent} * least AND 100 * most >= {percent} * host_least"
        )
        .select("host", "guest")
        .distinct()
    )


def _assign_tiles(sets: DataFrame, block_pairs: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each ``block`` to its tiles, keyed by ``(host, strip)``.

    Strip -1 is the diagonal tile, which multiplies a block by itself. Every other strip multiplies it by
    a batch of its paired ``guest`` blocks, totaling about one full block.
    """
    cumulative_window = (
        Window.partitionBy("host")
        .orderBy("guest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    strips = block_pairs.withColumn(
        "strip", F.floor(F.sum("guest.load").over(cumulative_window) / tile_rows)
    )
    off_diagonal = strips.select(
        "host", "strip", F.explode(F.array("host", "guest")).alias("block")
    ).distinct()
    diagonal = sets.filter("core IS NULL").groupBy("block").count().filter("count > 1")
    return off_diagonal.unionByName(
        diagonal.selectExpr("block AS host", "-1L AS strip", "block")
    )


def _component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first reachable row for each row and column of a bipartite graph, or -1 if it is isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _multiply(tile: pa.Table, size: int, percent: int) -> pa.Table:
    """Return the component ``root`` and the number of linked documents for each row of a tile that has links."""
    doc_ids, copies, is_left = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "is_host")
    )
    on_diagonal = is_left.all()
    is_right = is_left if on_diagonal else ~is_left
    matrix = _build_incidence_matrix(tile, size)
    left = matrix.of_rows(is_left)
    right = matrix.of_rows(is_right)
    adjacency = (100 + percent) * left.overlaps(right) >= percent * np.add.outer(
        left.sizes, right.sizes
    )

    roots = np.empty_like(doc_ids)
    link_counts = np.empty_like(doc_ids)
    roots[is_left], roots[is_right] = _component_roots(adjacency)
    link_counts[is_left], link_counts[is_right] = (
        adjacency @ copies[is_right],
        copies[is_left] @ adjacency,
    )
    link_counts -= copies * on_diagonal
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[is_left][roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_similarity_edges(
    candidates: DataFrame, sets: DataFrame, size: int, percent: int, tile_rows: int
) -> DataFrame:
    """Return ``(doc_id, root, links)`` for each tile and each core in which a set has links."""
    rows = join_on_id(candidates.select("doc_id", "prefix", "text"), sets)
    tile_edges = (
        rows.join(
            _assign_tiles(sets, _candidate_block_pairs(rows, percent), tile_rows),
            "block",
        )
        .select(
            "host",
            "strip",
            "doc_id",
            "copies",
            "text",
            (F.col("block") == F.col("host")).alias("is_host"),
        )
        .repartition(get_salt_bucket_count(rows), "host", "strip")
        .groupBy("host", "strip")
        .applyInArrow(
            lambda tile: release_memory_and_return(_multiply(tile, size, percent)),
            "doc_id long, root long, links long",
        )
    )
    core_members = annotate(
        sets.filter("core IS NOT NULL"),
        ["core"],
        root=F.min("doc_id"),
        members=F.sum("copies"),
    )
    return tile_edges.unionByName(
        core_members.selectExpr("doc_id", "root", "members - copies AS links")
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_percent: int = THRESHOLD_PERCENT,
    tile_rows: int = TILE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, n_links)`` for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles of
    ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold_percent``. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` is the number of other documents linked directly. ``tile_rows``
    and ``block_bytes`` control task size and do not affect the result.

    Null, empty or blank text has an empty set and no links. Text is never truncated. Rows are deduplicated
    by id, rows with a null id are dropped, and other columns are ignored (see ``prepare_documents``). An
    empty table gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be from 1 to 100 percent"
        )
    blocks = DocumentBlocks(
        prepare_documents(docs),
        partial(_build_incidence_matrix, size=shingle_words),
        block_bytes,
    )
    profiles = materialize_as_parquet(
        blocks.with_corpus_counts(
            partial(_profile_documents, percent=threshold_percent), _PROFILE
        )
    )
    candidates = profiles.filter("fingerprint IS NOT NULL")
    sets = _build_row_blocks(candidates, shingle_words, threshold_percent, tile_rows)
    edges = materialize_as_parquet(
        _find_similarity_edges(
            candidates, sets, shingle_words, threshold_percent, tile_rows
        )
    )

    components = connected_components(
        edges.selectExpr("doc_id AS node", "root AS other")
    )
    linked_sets = materialize_as_parquet(
        sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .selectExpr(
            "doc_id",
            "fingerprint",
            "nvl(component, doc_id) AS component",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
    )
    set_components = annotate(
        linked_sets, ["component"], component_id=F.min("doc_id")
    ).drop("doc_id", "component")
    doc_components = join_skew_aware(
        candidates.select("doc_id", "n_shingles", "fingerprint"),
        set_components,
        ["fingerprint"],
    )
    singletons = profiles.filter("fingerprint IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    return singletons.unionByName(doc_components.drop("fingerprint"))
