"""Periodic runs: stretches of text that repeat the same few words over and over.

A run is a stretch of words in which every word equals the one ``period`` places before, that
holds at least ``min_exponent`` periods and that no neighbouring word continues.  Generated
and scraped text is full of them ("buy now buy now buy now ...").

Every run has a Lyndon root: a piece of one period that is the longest Lyndon word (a sequence
smaller than all its proper endings) at its place, under an order of the words or under the
reversed order.  The grouping phase of Baier's suffix sorter yields the length of the longest
Lyndon word at every place directly; roots that repeat are then extended to both sides by
longest common extensions.  All of it takes nearly linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.word_arrays import Words, blank_separated, mix, slices, words_of

RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place (first phase of Baier's sorter).

    Places stand in groups of equal beginnings, ordered by them.  Groups are taken from the
    highest down.  A member's beginning is then final; it is appended to the beginning of the
    nearest place before it that is not final yet, which moves up to a group of its own.
    """
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    group = list(ranks)
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    final = bytearray(n)
    before = [-1] * n  # of a final place: a place before it with only final ones between
    found = [0] * n
    now = len(members) - 1
    if now >= 0:
        above[now] = -1
    while now >= 0:
        size = length[now]
        moves: dict[int, dict[int, list[int]]] = {}
        last, times = -1, 0
        for i in members[now]:
            if group[i] != now:
                continue  # it has moved up
            final[i] = 1
            found[i] = size
            p = i - 1
            while p >= 0 and final[p]:
                p = before[p]
            if i and final[i - 1]:
                before[i - 1] = p
            before[i] = p
            if p != last:
                if last >= 0:
                    moves.setdefault(times, {}).setdefault(group[last], []).append(last)
                last, times = p, 0
            times += 1
        if last >= 0:
            moves.setdefault(times, {}).setdefault(group[last], []).append(last)
        for times in sorted(moves, reverse=True):
            for old, places in moves[times].items():
                new = len(members)
                members.append(places)
                length.append(length[old] + times * size)
                up = above[old]
                below.append(old)
                above.append(up)
                above[old] = new
                below[up] = new  # a group that can still grow always has the current one above
                for i in places:
                    group[i] = new
        now = below[now]
    return found


def common_extension(codes: np.ndarray, i: int, j: int, step: int) -> int:
    """Number of equal codes from ``i`` and from ``j`` > ``i`` on, to the right or (-1) the left."""
    total, width = 0, 16
    room = len(codes) - j if step > 0 else i + 1
    while total < room:
        width = min(width, room - total)
        if step > 0:
            a, b = codes[i + total:i + total + width], codes[j + total:j + total + width]
        else:
            a = codes[i - total - width + 1:i - total + 1][::-1]
            b = codes[j - total - width + 1:j - total + 1][::-1]
        differ = a != b
        if differ.any():
            return total + int(differ.argmax())
        total, width = total + width, width * 4
    return total


def runs_in(codes: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """All runs of ``codes`` as (start, length, smallest period), by start, then period."""
    _, ranks = np.unique(codes, return_inverse=True)
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        sizes = np.array(lyndon_lengths(order.tolist()), np.int64)
        places = np.arange(len(sizes))
        for k in range(1, min_exponent - 1):  # a run holds so many whole roots, each after the last
            later = places + k * sizes[places]
            places = places[later < len(sizes)]
            places = places[sizes[places + k * sizes[places]] == sizes[places]]
        seen: dict[int, int] = {}  # by period, the end of the last stretch looked at
        for i, period in zip(places.tolist(), sizes[places].tolist()):
            if i + period <= seen.get(period, 0):
                continue
            left = common_extension(ranks, i - 1, i + period - 1, -1) if i else 0
            end = i + period + common_extension(ranks, i, i + period, 1)
            seen[period] = end
            length = end - i + left
            if length >= max(min_length, min_exponent * period):
                found.add((i - left, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeated_stretches(words: Words, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs.

    Every word of a run belongs to three consecutive words that stand at least ``times`` times
    in its document; all other words only separate runs, so leaving them out loses nothing.
    """
    at, phrases = words.phrases(3)
    covered = np.zeros(len(words.hashes) + 1, bool)
    if len(at):
        keys = phrases ^ mix(words.doc[at].astype(np.uint64))
        order = np.argsort(keys)
        ranked = keys[order]
        cuts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1], True])
        often = np.repeat(np.diff(cuts) >= times, np.diff(cuts))
        for shift in range(3):
            covered[at[order[often]] + shift] = True
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    begins[words.first[:-1]] = covered[words.first[:-1]]
    starts = np.flatnonzero(begins)
    stops = np.r_[np.flatnonzero(~covered), len(covered)]
    ends = stops[np.searchsorted(stops, starts)]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return starts, ends


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Words are separated by white space and numbered from 0.  The result has a row per input row:
    ``key``, ``runs`` (start, length, period; by start, then period) and ``collapsed`` (the kept
    words joined by one space).  A null or empty text has no runs and an empty ``collapsed``;
    repeated and null keys keep their rows; other columns are left out.  ``min_exponent`` is at
    least 4, ``min_length`` at least 6.
    """
    if min_exponent < 4 or min_length < 6:
        raise ValueError("runs of fewer than 4 periods or 6 words are not found by this method")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = blank_separated()
        for batch in slices(batches, "text"):
            w = words_of(batch.column("text"), table)
            runs: list[list] = [[] for _ in range(batch.num_rows)]
            dropped: dict[int, np.ndarray] = {}
            starts, ends = repeated_stretches(w, 3)
            long = ends - starts >= min_length
            docs_of = np.searchsorted(w.first, starts, side="right") - 1
            for a, b, d in zip(starts[long].tolist(), ends[long].tolist(), docs_of[long].tolist()):
                first = int(w.first[d])
                for s, length, period in runs_in(w.hashes[a:b], min_length, min_exponent):
                    s += a - first
                    runs[d].append((s, length, period))
                    if d not in dropped:
                        dropped[d] = np.zeros(int(w.first[d + 1]) - first, bool)
                    dropped[d][s + period:s + length] = True
            kept = []
            for d, (a, b) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist())):
                words = w.data[a:b].tobytes().split()
                kept.append(b" ".join(compress(words, ~dropped[d]) if d in dropped else words).decode())
            sizes = np.cumsum([0] + [len(r) for r in runs])
            flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
            fields = [pa.array(flat[:, i]) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"),
                 pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                          pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                 pa.array(kept, pa.string())], names=["key", "runs", "collapsed"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (source.mapInArrow(find, f"key {kind}, runs {RUNS}, collapsed string")
            .withColumnRenamed("key", key))


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the longest run and digests.

    The longest run is the first of the longest ones; without runs its columns are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                    (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked))
    length, period = F.col("best.length"), -F.col("best.period")
    return best.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
