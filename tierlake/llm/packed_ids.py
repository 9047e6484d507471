"""Token ids in bit-packed files that can be read from any position.

Each id takes as many bits as the largest id of the vocabulary needs.  A file holds blocks
of packed ids, then an index with the byte offset of every block and the key and first id
of every document, then a trailer that says where the index starts.  Blocks hold a multiple
of 64 ids, so 64 ids fill whole 64-bit words and whole lanes are packed with array shifts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tierlake.llm.shared_files import new_folder, stored
from tierlake.llm.word_arrays import blank_separated, slices, words_of

MAGIC = b"IDS1"
BLOCK = 1 << 16
NO_KEY = -(1 << 63)  # stands for a null key in the index


def pack(ids: np.ndarray, width: int) -> bytes:
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), width), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    lanes = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)


class Writer:
    """Streams documents into one file."""

    def __init__(self, out, width: int):
        self.out, self.width = out, width
        self.offsets, self.keys, self.starts = [], [], []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        out.write(MAGIC + bytes([width, 0, 0, 0]))
        self.at = 8

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(NO_KEY if key is None else key)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, n, BLOCK):
            self.offsets.append(self.at)
            self.at += self.out.write(pack(ids[at:min(at + BLOCK, n)], self.width))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        index = np.array([*self.offsets, *self.keys, *self.starts], "<i8").tobytes()
        self.out.write(index)
        self.out.write(np.array([self.at, len(self.offsets), len(self.keys), self.n_ids],
                                "<i8").tobytes() + MAGIC)
        self.out.close()


class Reader:
    """Random access to the ids of one file."""

    TRAILER = 36

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.width = source.read_at(8, 0)[4]
        tail = source.read_at(self.TRAILER, size - self.TRAILER)
        if tail[-4:] != MAGIC:
            raise ValueError("not a complete file of packed ids")
        at, blocks, docs, self.n_ids = (int(x) for x in np.frombuffer(tail[:-4], "<i8"))
        index = np.frombuffer(source.read_at(size - self.TRAILER - at, at), "<i8")
        self.offsets = np.r_[index[:blocks], at]
        self.keys = index[blocks:blocks + docs]
        self.starts = np.r_[index[blocks + docs:], self.n_ids]

    def ids(self, start: int, end: int) -> np.ndarray:
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self.source.read_at(int(self.offsets[last + 1] - self.offsets[first]),
                                   int(self.offsets[first]))
        return unpack(data, self.width)[start - first * BLOCK:end - first * BLOCK]

    def document(self, number: int) -> np.ndarray:
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that lower-case texts, drop white space, and keep letters apart from
    digits and punctuation: words are also cut between an ASCII letter and another ASCII
    character, but never beside an apostrophe, which may start a contraction.  Texts that
    spell out a special token are encoded whole.  Words are told apart by 64-bit hashes.  New words go to the tokenizer in long texts, with a
    separator of one known id between them; at most ``most`` words are remembered.
    """

    def __init__(self, tokenizer, most: int = 400_000):
        self.tokenizer, self.most = tokenizer, most
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.table = blank_separated()
        self.table[65:91] += 32
        letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
        self.sides = np.where(letter, 1, -1).astype(np.int8)
        self.sides[[9, 10, 11, 12, 13, 32, 39, *range(128, 256)]] = 0
        self.separator, self.mark = next(
            (c, e[0]) for c in "¤¦§¶|" if len(e := self._encode([c])[0]) == 1)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        alone = np.array([self.separator in w for w in words], bool)
        plain = np.flatnonzero(~alone)
        joined = [f" {self.separator} ".join([words[i] for i in plain[a:a + 500]])
                  for a in range(0, len(plain), 500)]
        found = []
        for text_ids in self._encode(joined):
            cuts = np.flatnonzero(text_ids == self.mark)
            found += zip(np.r_[0, cuts + 1], np.r_[cuts, len(text_ids)], [text_ids] * (len(cuts) + 1))
        order = np.r_[plain, np.flatnonzero(alone)]
        parts = [ids[a:b] for a, b, ids in found] + self._encode([words[i] for i in np.flatnonzero(alone)])
        size = np.array([len(x) for x in parts], np.int64)
        at = np.cumsum(size) - size + len(self.ids)
        self.ids = np.concatenate([self.ids, *parts])
        known = np.r_[self.known, hashes[order]]
        rank = np.argsort(known)
        self.known, self.at, self.size = known[rank], np.r_[self.at, at][rank], np.r_[self.size, size][rank]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        w = words_of(column, self.table, self.sides)
        distinct, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        place = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[place] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            text = w.data.tobytes()
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(w.start[first[new]], w.end[first[new]])])
        place = np.searchsorted(self.known, distinct)[which]
        size = self.size[place]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.at[place] - ends + size, size) + np.arange(size.sum())]
        bounds = np.r_[0, ends][w.first]
        found = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        text = w.data.tobytes()
        if any(t in text for t in self.special):
            for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:])):
                if any(t in text[a:b] for t in self.special):
                    found[i] = self._encode([text[a:b].decode()])[0]
        return found


class TextEncoder:
    """Encodes whole texts; right for every tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        texts = column.fill_null("").to_pylist()
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
              key: str = "doc_id", text: str = "text", order: tuple[str, ...] = (),
              word_by_word: bool = False) -> DataFrame:
    """Encode every text and write the ids in the order of ``order``, else of the key.

    ``tokenizer`` is the JSON text of a tokenizer; special tokens are not added, but
    ``end_id`` follows each document.  ``word_by_word`` is several times faster, for
    tokenizers that drop white space.  Null texts count as empty, rows with a null key come
    first, repeated keys are written once each.  The result has one row per file: ``part``
    (files in that order), ``path``, ``n_docs``, ``n_ids``.  A repeated task replaces its own
    file with the same content.
    """
    from tokenizers import Tokenizer

    highest = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id or 0, 1)
    width = highest.bit_length()
    tail = np.array([] if end_id is None else [end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        task, encoder, out = TaskContext.get(), None, None
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{task.partitionId():06d}.ids"
        for b in slices(batches, "text", 1 << 20, 4096):
            if out is None:
                encoder = (WordEncoder if word_by_word else TextEncoder)(Tokenizer.from_str(tokenizer))
                store.create_dir(root, recursive=True)
                draft = f"{name}.{task.taskAttemptId()}"
                out = Writer(store.open_output_stream(draft), width)
            for k, ids in zip(b.column("key").to_pylist(), encoder.encode(b.column("text"))):
                out.add(k, np.concatenate([ids, tail]))
        if out is not None:
            out.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict({
                "part": [task.partitionId()], "path": [name], "n_docs": [len(out.keys)],
                "n_ids": [out.n_ids]})

    by = [F.col(c).alias(f"order{i}") for i, c in enumerate(order or (key,))]
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *by)
    names = [f"order{i}" for i in range(len(by))]
    ordered = source.repartitionByRange(*names).sortWithinPartitions(*names, "key", "text")
    return stored(ordered.select("key", "text").mapInArrow(write, "part long, path string, n_docs long, n_ids long"),
                  "id-files")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: key, ``start`` over all files, and their ids."""
    return _per_document(files, folder, "ids array<long>",
                         lambda ids: pa.array([x.tolist() for x in ids], pa.list_(pa.int64())))


def checksums(files: DataFrame, folder: str) -> DataFrame:
    """As ``read_ids``, with the number of ids and their CRC-32 in place of the ids."""
    def crcs(ids: list[np.ndarray]) -> pa.Array:
        return pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
    return _per_document(files, folder, "ids_crc32 long", crcs)


def _per_document(files: DataFrame, folder: str, column: str, result) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for b in batches:
            for path, before in zip(b.column("path").to_pylist(), b.column("before").to_pylist()):
                with store.open_input_file(path) as source:
                    r = Reader(source)
                    docs, at = len(r.keys), 0
                    while at < docs:  # documents of about sixteen blocks at a time
                        to = int(np.searchsorted(r.starts, r.starts[at] + 16 * BLOCK, side="right")) - 1
                        to = min(max(to, at + 1), docs)
                        ids = r.ids(int(r.starts[at]), int(r.starts[to]))
                        bounds = r.starts[at:to + 1] - r.starts[at]
                        keys = r.keys[at:to]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, mask=keys == NO_KEY), pa.array(r.starts[at:to] + before),
                             pa.array(np.diff(bounds)),
                             result([ids[s:e] for s, e in zip(bounds[:-1], bounds[1:])])],
                            names=["key", "start", "n_tokens", column.split()[0]])
                        at = to

    # One row per file passes through this window, not the documents.
    before = F.sum("n_ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    n = max(1, files.count())
    return placed.select("path", "before").repartitionByRange(n, "before").mapInArrow(
        read, f"key long, start long, n_tokens long, {column}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report what the files hold."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2,
                   order: tuple[str, ...] = ()) -> DataFrame:
    """Write ``docs`` to new files in the shared folder and read back one row for each.

    ``tokenizer_path`` names a tokenizer file that drops white space; by default the word
    tokenizer in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(docs.sparkSession, "token-ids")
    files = write_ids(docs, folder, tokenizer_json(path), end_id, order=order, word_by_word=True)
    return checksums(files, folder).withColumnRenamed("key", "doc_id")
