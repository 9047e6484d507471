"""Removal of passages that also stand in an earlier document.

Passages are runs of ``window`` words.  Every such run is represented by the shorter phrase in
it with the least hash, so two equal passages always share a phrase, and only one phrase in
about twenty words has to be compared across documents.  Phrases found in several documents
are compiled into Aho-Corasick automata, one for each shard of documents, which locate every
occurrence; the passages around the occurrences are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.shared_files import stored
from tierlake.llm.word_arrays import WORD_BASE, blank_separated, run_hashes, slices, words_of

OTHER_BASE = 0xA0761D6478BD642F  # odd; gives passages a second hash, so 128 bits tell them apart


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    least, span = values, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _survey(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Words, digest of the unchanged words, and representing phrases of each document."""
    for b in slices(batches, "text"):
        w = words_of(b.column("text"), blank_separated())
        text = w.data.tobytes()
        digests = [hashlib.sha256(b" ".join(text[s:e].split())).hexdigest()
                   for s, e in zip(w.bounds[:-1], w.bounds[1:])]
        phrases = [[] for _ in range(b.num_rows)]
        n = len(w.hashes)
        if n >= window:
            at = np.arange(n - phrase + 1)
            least = sliding_least(run_hashes(w.hashes, at, at + phrase, WORD_BASE), window - phrase + 1)
            doc = w.doc
            inside = np.flatnonzero(doc[:n - window + 1] == doc[window - 1:])
            chosen, owner = least[inside].view(np.int64), doc[inside]
            new = np.r_[True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])][:len(inside)]
            chosen, owner = chosen[new], owner[new]
            cuts = np.searchsorted(owner, np.arange(b.num_rows + 1))
            phrases = [chosen[s:e] for s, e in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [b.column("key"), b.column("h1"), b.column("h2"), pa.array(np.diff(w.first)),
             pa.array(digests, pa.string()), pa.array(phrases, pa.list_(pa.int64()))],
            names=["key", "h1", "h2", "n_words", "sha256", "phrases"])


def _locate(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Passages around every occurrence of the shard's repeated phrases."""
    from ahocorasick import Automaton

    for b in slices(batches, "text"):
        w = words_of(b.column("text"), blank_separated())
        data = w.data.tobytes()
        texts = [b" ".join(data[s:e].split()).decode() for s, e in zip(w.bounds[:-1], w.bounds[1:])]
        at, hashes = w.phrases(phrase)
        wanted = np.unique(b.column("phrases").flatten().to_numpy()).view(np.uint64)
        wanted.sort()
        place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        known = np.flatnonzero(wanted[place] == hashes)
        _, first = np.unique(hashes[known], return_index=True)
        automaton = Automaton()
        for p in at[known[first]]:
            words = [data[s:e] for s, e in zip(w.start[p:p + phrase], w.end[p:p + phrase])]
            automaton.add_word(f" {b' '.join(words).decode()} ", True)
        automaton.make_automaton()
        starts, passages, others = [], [], []
        for d, text in enumerate(texts):
            n, base = int(w.first[d + 1] - w.first[d]), int(w.first[d])
            ends = np.fromiter((e for e, _ in automaton.iter(f" {text} ")), np.int64)
            stops = np.cumsum(np.fromiter(map(len, text.split(" ")), np.int64) + 1)
            last = np.searchsorted(stops, ends)  # word in front of the closing space
            marks = np.zeros(n + 2, np.int64)
            np.add.at(marks, np.maximum(last - window + 1, 0), 1)
            np.add.at(marks, last - phrase + 2, -1)
            begin = np.flatnonzero(np.cumsum(marks)[:max(n - window + 1, 0)] > 0)
            starts.append(begin)
            for found, factor in ((passages, WORD_BASE), (others, OTHER_BASE)):
                found.append(run_hashes(w.hashes[base:base + n], begin, begin + window, factor).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(b.column(c) for c in ("key", "h1", "h2", "text")), pa.array(starts, pa.list_(pa.int64())),
             pa.array(passages, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))],
            names=["key", "h1", "h2", "text", "starts", "passages", "others"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        removed, kept = [], []
        for text, starts in zip(b.column("text").to_pylist(), b.column("starts")):
            words = np.array(text.encode().split(), dtype=object)
            marks = np.zeros(len(words) + 1, np.int64)
            begin = starts.values.to_numpy()
            np.add.at(marks, begin, 1)
            np.add.at(marks, begin + window, -1)
            gone = np.cumsum(marks[:-1]) > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words[~gone]).decode())
        yield pa.RecordBatch.from_arrays(
            [b.column("key"), b.column("h1"), b.column("h2"), pa.array(removed, pa.int64()),
             pa.array(kept, pa.string())], names=["key", "h1", "h2", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                   phrase: int = 8) -> DataFrame:
    """Per row: key, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller key.  Runs are judged on the input, not on what is left.  ``kept_text`` is null
    where nothing was removed; the digest always covers the kept words, joined by spaces.
    Words are separated by ASCII white space.  A null text has no words; a row with a null key
    is left alone; rows with the same key are not earlier than one another.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")})
    survey = stored(rows.mapInArrow(
        lambda it: _survey(it, window, phrase),
        f"key {kind}, h1 long, h2 long, n_words long, sha256 string, phrases array<long>"), "phrase-survey")

    # A later copy of a whole text goes entirely; only the first one takes part below.
    first = survey.where("key is not null").groupBy("h1", "h2").agg(F.min("key").alias("first"))
    survey = survey.join(first, ["h1", "h2"], "left").withColumn("copy", F.coalesce(F.col("key") > F.col("first"), F.lit(False)))
    phrases = stored(survey.where(~F.col("copy") & F.col("key").isNotNull())
                     .select("key", F.explode("phrases").alias("phrase")), "phrases")
    shared = phrases.groupBy("phrase").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b")
    lists = phrases.join(shared.select("phrase"), "phrase", "left_semi") \
        .groupBy("key").agg(F.collect_set("phrase").alias("phrases"))
    located = stored(rows.join(lists, "key").mapInArrow(
        lambda it: _locate(it, window, phrase),
        f"key {kind}, h1 long, h2 long, text string, starts array<long>, passages array<long>, "
        "others array<long>"), "located-passages")

    row = ["key", "h1", "h2"]
    passages = located.select("key", "h1", F.inline(F.arrays_zip(
        F.col("starts").alias("start"), F.col("passages").alias("passage"), F.col("others").alias("other"))))
    earliest = passages.groupBy("passage", "other").agg(F.min("key").alias("first"), F.max("key").alias("last")) \
        .where("first < last").drop("last")
    repeated = passages.join(earliest, ["passage", "other"]).where("key > first") \
        .groupBy("key", "h1").agg(F.collect_list("start").alias("starts"))
    changed = located.select(*row, "text").dropDuplicates(["key", "h1"]).join(repeated, ["key", "h1"]) \
        .mapInArrow(lambda it: _cut(it, window), f"key {kind}, h1 long, h2 long, n_removed long, kept_text string")
    whole = F.col("copy") & (F.col("n_words") >= window)
    judged = survey.drop("phrases").join(changed, row, "left").select(
        F.col("key").alias(key), "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"), "sha256")
    return judged.withColumn("kept_sha256", F.coalesce(F.sha2(F.col("kept_text").cast("binary"), 256), "sha256")) \
        .drop("sha256")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps when passages of earlier documents are removed."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
