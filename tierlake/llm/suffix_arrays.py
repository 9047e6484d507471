"""Benchmark decontamination with suffix arrays over the training text.

Documents are cut into shards of bounded size inside the tasks that read them.  Each shard
builds a suffix array over its words; every suffix of every benchmark item is then
binary-searched in it.  A hit gives the exact places where a window of benchmark words
stands in the training text and the longest verbatim match there.  Documents never move:
the only thing sent to the tasks is the benchmark, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.shared_files import stored
from tierlake.llm.word_arrays import Words, lowered_alphanumeric, slices, words_of

SCANS_AT_ONCE = 4  # blocks of the benchmark that one task holds
RESULT = ("n_words long, hits array<struct<first: long, end: long>>, items array<string>, "
          "longest_match long, longest_item string, longest_at long")
RANGE = pa.struct([("first", pa.int64()), ("end", pa.int64())])


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by the following ``depth`` words or more (prefix doubling)."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    order, span = np.argsort(rank, kind="stable"), 1
    while span < depth:
        following = np.zeros_like(rank)
        following[:-span] = rank[span:]
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.r_[1, key[order][1:] != key[order][:-1]])
        rank, span = new, span * 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, wanted: np.ndarray, length: np.ndarray,
           upper: bool) -> np.ndarray:
    """Binary search of each row of ``wanted`` (its first ``length`` words) in the order."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order), np.int64)
    steps = np.arange(wanted.shape[1])
    inside = steps < length[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)][:, None] + steps
        there = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], np.uint64(0))
        differs = (there != wanted) & inside
        where = differs.argmax(1)
        rows = np.arange(len(wanted))
        less = differs.any(1) & (there[rows, where] < wanted[rows, where])
        right = less | (upper & ~differs.any(1))
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


class Benchmark:
    """Items as word arrays, with the distinct windows that count as a leak."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        w = words_of(pa.array(texts, pa.string()), lowered_alphanumeric())
        self.ids, self.words, self.first = np.array(ids, dtype=object), w.hashes, w.first
        n = np.diff(w.first)
        counts = np.where(n > 0, np.maximum(n - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(n)), counts)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + w.first[:-1][item]
        length = np.minimum(n[item], window)
        steps = np.arange(window)
        padded = np.r_[self.words, np.zeros(window, np.uint64)]
        grid = np.where(steps < length[:, None], padded[begin[:, None] + steps], np.uint64(0))
        self.grid, self.of = np.unique(grid, axis=0, return_inverse=True)
        self.of = self.of.reshape(-1)
        self.length = (self.grid != 0).sum(1)
        self.item, self.begin = item, begin
        self.by_window = np.argsort(self.of, kind="stable")
        self.bounds = np.searchsorted(self.of[self.by_window], np.arange(len(self.grid) + 1))


def shard_hits(w: Words, bench: Benchmark, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in the shard and window numbers of all occurrences."""
    none = np.zeros(0, np.int64)
    if not len(w.hashes) or not len(bench.grid):
        return none, none
    # One zero between documents: it equals no word, so no match runs across.
    text = np.zeros(len(w.hashes) + len(w.first), np.uint64)
    text[np.arange(len(w.hashes)) + w.doc] = w.hashes
    order = suffix_order(text, window)
    low = _bound(text, order, bench.grid, bench.length, False)
    high = _bound(text, order, bench.grid, bench.length, True)
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
    before = w.first[:-1] + np.arange(len(w.first) - 1)
    doc = np.searchsorted(before, at, side="right") - 1
    return at - doc, which


def _longest(w: Words, at: np.ndarray, limit: np.ndarray, bench: Benchmark, begin: np.ndarray,
             stop: np.ndarray) -> np.ndarray:
    """Words that agree from ``at`` in the text and ``begin`` in the item onwards."""
    length = np.zeros(len(at), np.int64)
    active = np.arange(len(at))
    while len(active):
        a, b = at[active] + length[active], begin[active] + length[active]
        fits = (a < limit[active]) & (b < stop[active])
        active, a, b = active[fits], a[fits], b[fits]
        active = active[w.hashes[a] == bench.words[b]]
        length[active] += 1
    return length


def _ranges(inside: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    return [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def _joined(ranges: list[dict]) -> list[dict]:
    """Ranges in order, with overlapping and touching ones made one."""
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["first"]):
        if out and r["first"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], r["end"])
        else:
            out.append(dict(r))
    return out


def scan(batches: Iterator[pa.RecordBatch], bench: Benchmark, window: int,
         names: list[str]) -> Iterator[pa.RecordBatch]:
    """Columns ``names`` of each row with its matches, added to those of an earlier scan if it has any."""
    for batch in slices(batches, "text"):
        w = words_of(batch.column("text"), lowered_alphanumeric())
        at, which = shard_hits(w, bench, window)
        covered = np.zeros(len(w.hashes) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + bench.length[which], -1)
        inside = np.cumsum(covered) > 0
        docs = np.searchsorted(w.first, at, side="right") - 1
        items: list[list[str]] = [[] for _ in range(batch.num_rows)]
        hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        best = np.zeros(batch.num_rows, np.int64)
        best_item: list[str | None] = [None] * batch.num_rows
        best_at = np.full(batch.num_rows, -1)
        for d in np.unique(docs):
            mine = docs == d
            seen, begin, stop = which[mine], w.first[d], w.first[d + 1]
            hits[d] = _ranges(inside[begin:stop])
            found = np.concatenate([bench.by_window[bench.bounds[x]:bench.bounds[x + 1]] for x in seen])
            items[d] = sorted(set(bench.ids[bench.item[found]]))
            places = np.repeat(at[mine], bench.bounds[seen + 1] - bench.bounds[seen])
            item = bench.item[found]
            size = _longest(w, places, np.full(len(places), stop), bench,
                            bench.begin[found], bench.first[item + 1])
            top = int(size.argmax())
            best[d], best_item[d] = size[top], bench.ids[item[top]]
            best_at[d] = places[top] - begin
        if "hits" in batch.schema.names:
            earlier = batch.select(["hits", "items", "longest_match", "longest_item", "longest_at"]).to_pylist()
            for d, e in enumerate(earlier):
                if e["hits"]:
                    hits[d], items[d] = _joined(hits[d] + e["hits"]), sorted({*items[d], *e["items"]})
                    if e["longest_match"] >= best[d]:
                        best[d], best_item[d], best_at[d] = e["longest_match"], e["longest_item"], e["longest_at"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in names]
            + [pa.array(np.diff(w.first)), pa.array(hits, pa.list_(RANGE)),
               pa.array(items, pa.list_(pa.string())),
               pa.array(best), pa.array(best_item, pa.string()),
               pa.array(best_at, mask=best_at < 0)],
            names=[*names, "n_words", "hits", "items", "longest_match", "longest_item", "longest_at"])


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int,
                     block_chars: int) -> Iterator[tuple[int, Benchmark]]:
    """Blocks of about ``block_chars`` characters, at least one, each with how many follow it.

    A block is read when it is asked for, so the driver need not hold the whole benchmark.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"),
                             F.col(text).alias("t")).where(F.length("t") > 0)
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_chars))
    for b in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n_blocks)) == b).collect()
        yield n_blocks - 1 - b, Benchmark([r.i for r in rows], [r.t for r in rows], window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                      text: str = "text", item: str = "item_id", item_text: str = "text",
                      window: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """Per document: words, leaked word ranges, items found, longest verbatim match.

    A window is ``window`` consecutive words of an item, or the whole item if it is
    shorter; ``hits`` are the word ranges covered by occurring windows and ``longest_at``
    the word position of the longest match.  Null or empty texts have no words and match
    nothing, repeated rows are judged alike, and an empty benchmark leaves every document
    clean.  What the driver or a task holds of the benchmark does not grow with it.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    # Scans follow one another on the same rows, so rows need no identity; the last drops the text.
    found = source
    for left, bench in benchmark_blocks(benchmark, item, item_text, window, block_chars):
        names, schema = (["key", "text"], f"key {kind}, text string, {RESULT}") if left else (["key"], f"key {kind}, {RESULT}")
        found = found.mapInArrow(lambda it, bench=bench, names=names: scan(it, bench, window, names), schema)
        if left and left % SCANS_AT_ONCE == 0:
            found = stored(found, "benchmark-scans")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.withColumnRenamed("key", key).withColumn("n_hit", n_hit)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """Rows of ``docs`` in which no benchmark window occurs; columns stay as they are."""
    def clean(batches: Iterator[pa.RecordBatch], bench: Benchmark) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            w = words_of(batch.column(text), lowered_alphanumeric())
            at, _ = shard_hits(w, bench, window)
            leaked = np.searchsorted(w.first, at, side="right") - 1
            yield batch.filter(pa.array(~np.isin(np.arange(batch.num_rows), leaked)))

    for left, bench in benchmark_blocks(benchmark, item, item_text, window, block_chars):
        docs = docs.mapInArrow(lambda it, bench=bench: clean(it, bench), docs.schema)
        if left and left % SCANS_AT_ONCE == 0:
            docs = stored(docs, "benchmark-scans")
    return docs


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark leaks of every document, with a digest of the items found."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "longest_item", "longest_at")
