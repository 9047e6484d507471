"""Similarity join of documents on word n-grams by chosen paths.

Documents are sets of word n-grams, embedded into ``TOKENS`` min-hash tokens each.  A path
starts at a run's root; at each node a set follows every token whose hash under the path is
low, on average ``1 / similarity`` tokens, so similar sets share paths and others part.
Buckets that are still large are split further along their sets' tokens; small ones are
compared by brute force.  Runs repeat until a pair at the threshold is missed less often than
the target recall allows.  What meets in a bucket forms candidate groups, inside which the
exact Jaccard similarity of every pair is computed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.components import components
from tierlake.llm.groups import by_task, lowest_linked, pair_blocks, whole_groups
from tierlake.llm.shared_files import stored
from tierlake.llm.word_arrays import WORD_BASE, Words, blank_separated, mix, run_hashes, slices, words_of

TOKENS = 64


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of each n-gram; a shorter text is one n-gram of all its words."""
    at, hashes = w.phrases(n)
    count = np.diff(w.first)
    short = np.flatnonzero((count > 0) & (count < n))
    docs = np.r_[w.doc[at], short]
    hashes = np.r_[hashes, run_hashes(w.hashes, w.first[short], w.first[short + 1], WORD_BASE)]
    order = np.argsort(docs, kind="stable")
    return docs[order], hashes[order]


def _embed(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    for b in slices(batches, "text"):
        docs, hashes = ngrams(words_of(b.column("text"), blank_separated()), n)
        present, first = np.unique(docs, return_index=True)
        tokens = np.zeros((b.num_rows, TOKENS), np.uint32)
        if len(present):
            for i, f in enumerate(factors):
                tokens[present, i] = np.minimum.reduceat(hashes * f, first) >> np.uint64(32)
        has = np.isin(np.arange(b.num_rows), present)
        yield pa.RecordBatch.from_arrays(
            [b.column("key"), b.column("h1"), b.column("h2"),
             pa.array([t.tobytes() if h else None for t, h in zip(tokens, has)], pa.binary())],
            names=["key", "h1", "h2", "tokens"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def extend(tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray, similarity: float,
           levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the chosen tokens of ``rows`` for some levels; return rows and end nodes."""
    places = np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)
    low = np.uint64(int((1 << 64) / (similarity * TOKENS)))
    for _ in range(levels):
        hashed = mix((tokens[rows] | places) ^ nodes[:, None])
        at, token = np.nonzero(hashed < low)
        rows, nodes = rows[at], mix(hashed[at, token] + np.uint64(1))
    return rows, nodes


def _paths(batches: Iterator[pa.RecordBatch], similarity: float, levels: int, runs: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 1000):
            part = b.slice(at, 1000)
            tokens = _matrix(part.column("tokens"))
            if runs:
                rows = np.tile(np.arange(len(tokens)), runs)
                nodes = np.repeat(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(tokens))
            else:
                rows, nodes = np.arange(len(tokens)), part.column("node").to_numpy().view(np.uint64)
            rows, nodes = extend(tokens, rows, nodes, similarity, levels)
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), part.column("id").take(pa.array(rows))],
                                             names=["node", "id"])


def _bucket_links(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Links each member to the least one of the similar members of its bucket."""
    for table, bounds in whole_groups(batches, "task"):
        ids, side = table.column("id").combine_chunks(), table.column("side").to_numpy()
        alone, tokens = table.column("alone").to_numpy(), _matrix(table.column("tokens"))
        a, b = [], []
        for s, e in zip(bounds[:-1], bounds[1:]):
            links = np.zeros((e - s, e - s), bool)
            for r in range(s, e, 64):
                links[r - s:r - s + 64] = (tokens[r:min(r + 64, e), None] == tokens[None, s:e]).sum(2) >= least
            if not alone[s]:
                links &= side[s:e, None] != side[None, s:e]
            root = lowest_linked(links)
            linked = np.flatnonzero(root != np.arange(e - s))
            a.append(linked + s)
            b.append(root[linked] + s)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(a))), ids.take(pa.array(np.concatenate(b)))],
                                         names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        docs, hashes = ngrams(words_of(b.column("text"), blank_separated()), n)
        cuts = np.searchsorted(docs, np.arange(b.num_rows + 1))
        sets = [np.unique(hashes[s:e]).view(np.int64) for s, e in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([b.column("id"), b.column("component"), pa.array(sets, pa.list_(pa.int64()))],
                                         names=["id", "component", "grams"])


def _exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Number of similar members, and the least of those linked, for each member of a task."""
    for table, bounds in whole_groups(batches, "task"):
        ids, side = table.column("id").combine_chunks(), table.column("side").to_numpy()
        alone, grams = table.column("alone").to_numpy(), table.column("grams").combine_chunks()
        offsets, values = grams.offsets.to_numpy(), grams.values.to_numpy()
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for s, e in zip(bounds[:-1], bounds[1:]):
            size = np.diff(offsets[s:e + 1]).astype(np.float64)
            own = np.repeat(np.arange(e - s), size.astype(np.int64))
            _, column, seen = np.unique(values[offsets[s]:offsets[e]], return_inverse=True, return_counts=True)
            shared = np.cumsum(seen > 1) - 1  # n-grams of one member alone add nothing
            kept = seen[column] > 1
            own, column = own[kept], shared[column[kept]]
            order = np.argsort(column, kind="stable")
            own, column = own[order], column[order]
            common = np.zeros((e - s, e - s), np.float32)
            width = 4096
            for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                lo, hi = np.searchsorted(column, [at, at + width])
                part = np.zeros((e - s, width), np.float32)
                part[own[lo:hi], column[lo:hi] - at] = 1
                common += part @ part.T
            links = common >= similarity * (size[:, None] + size - common) - 1e-6
            np.fill_diagonal(links, False)
            if not alone[s]:
                links &= side[s:e, None] != side[None, s:e]
            count[s:e], root[s:e] = links.sum(1), lowest_linked(links) + s
        yield pa.RecordBatch.from_arrays([ids, pa.array(count), ids.take(pa.array(root))], names=["id", "n", "root"])


def runs_needed(similarity: float, levels: int, recall: float) -> int:
    """Runs after which a pair at the threshold shares an end node with the given chance.

    The number of tokens that such a pair shares varies, so the chance is a mean over it.
    """
    follow, misses = 1 / (similarity * TOKENS), []
    for shared in range(TOKENS + 1):
        meets = 1.0
        for _ in range(levels):
            meets = 1 - (1 - follow * meets) ** shared
        share = math.comb(TOKENS, shared) * similarity ** shared * (1 - similarity) ** (TOKENS - shared)
        misses.append((share, 1 - meets))
    runs = 1
    while sum(share * miss ** runs for share, miss in misses) > 1 - recall:
        runs += 1
    return runs


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                      similarity: float = 0.8, recall: float = 0.9995, levels: int = 3,
                      bucket_rows: int = 500, deepest: int = 6) -> DataFrame:
    """Per row: key, ``class_id``, ``n_links`` and ``group_id``.

    ``class_id`` is the least key with the same text, ``n_links`` the number of different
    texts whose n-gram sets have at least the given Jaccard similarity, and ``group_id`` the
    least key that can be reached over such links.  Words are separated by ASCII white space.
    Texts without a word link to nothing; a null text counts as empty; a text that only rows
    with a null key have gets no class and no links.  Keys are integers.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")})
    embedded = stored(rows.mapInArrow(lambda it: _embed(it, n), "key long, h1 long, h2 long, tokens binary"), "embedded")
    classes = embedded.groupBy("h1", "h2").agg(F.min("key").alias("id"))
    points = stored(embedded.where("tokens is not null").join(classes.select("id").distinct(), F.col("key") == F.col("id"))
                    .select("id", "tokens").dropDuplicates(["id"]), "points")

    # Full buckets are split down to the deepest level, where fewer pairs still meet.
    runs = runs_needed(similarity, max(levels, deepest), recall)
    nodes = points.mapInArrow(lambda it: _paths(it, similarity, levels, runs), "node long, id long")
    buckets, depth = None, levels
    while True:
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        met = stored(nodes.join(sizes, "node"), "buckets")
        large = (F.col("size") > bucket_rows) & F.lit(depth < deepest)
        part = met.where(~large).select("node", "id")
        buckets = part if buckets is None else buckets.unionByName(part)
        if met.where(large).isEmpty():
            break
        nodes = met.where(large).select("node", "id").join(points, "id") \
            .mapInArrow(lambda it: _paths(it, similarity, 1, 0), "node long, id long")
        depth += 1
    # Four standard deviations below the tokens that a pair at the threshold shares.
    least = math.floor(TOKENS * similarity - 4 * math.sqrt(TOKENS * similarity * (1 - similarity)))
    dealt = pair_blocks(buckets, "node", "id", bucket_rows).join(points, "id")
    links = by_task(dealt.select("task", "side", "alone", "id", "tokens")) \
        .mapInArrow(lambda it: _bucket_links(it, least), "a long, b long")
    candidates = components(links, "candidate-groups")

    sets = stored(rows.join(candidates, F.col("key") == F.col("id")).dropDuplicates(["id"])
                  .select("id", "component", "text")
                  .mapInArrow(lambda it: _sets(it, n), "id long, component long, grams array<long>"), "ngram-sets")
    checked = stored(by_task(pair_blocks(sets, "component", "id", bucket_rows).select("task", "side", "alone", "id", "grams"))
                     .mapInArrow(lambda it: _exact_links(it, similarity), "id long, n long, root long"), "exact-links")
    counts = checked.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(checked.select(F.col("id").alias("a"), F.col("root").alias("b")), "groups") \
        .withColumnRenamed("component", "group_id")
    judged = classes.join(counts, "id", "left").join(groups, "id", "left")
    return embedded.select("key", "h1", "h2").join(judged, ["h1", "h2"]).select(
        F.col("key").alias(key), F.col("id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_id", "id").alias("group_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Rows of ``docs`` with the least key of their group; columns stay as they are.

    Of repeated rows one stays.  Rows with a null key stay unless a row with a key has their text.
    """
    found = stored(similar_documents(docs, key, text, **options), "similar-documents")
    kept = docs.join(found.where(F.col(key) == F.col("group_id")).select(key).distinct(), key, "left_semi")
    if not found.groupBy(key).count().where(f"`{key}` is not null and count > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    if found.where(F.col(key).isNull() & F.col("group_id").isNull()).isEmpty():
        return kept.select(docs.columns)
    known = docs.where(F.col(key).isNotNull()).select(F.coalesce(text, F.lit("")).alias("_text")).distinct()
    keyless = docs.where(F.col(key).isNull()).join(known, F.coalesce(text, F.lit("")) == known["_text"], "left_anti")
    return kept.select(docs.columns).unionByName(keyless.select(docs.columns).dropDuplicates([text]))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, number of similar texts, and group of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
