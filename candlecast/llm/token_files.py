"""Token-id files: one concatenated id array per block with Elias-Fano document boundaries.

A token file is a Parquet folder.  Each row is a block: consecutive documents in
ascending ``doc_id`` order, their ids joined into one binary (2 bytes an id where
the vocabulary allows it), and the boundaries between the documents as an
Elias-Fano sequence.  That sequence splits every boundary into low bits, stored
as they are, and high bits, stored in unary, and takes about two bits plus
``log2(ids / documents)`` per document.  Sampled positions of the unary part let
``Boundaries.select`` find one boundary without decoding the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed, tokenizer_file
from candlecast.llm.text_hashing import CASED_CODES, text_slices, word_hashes
from candlecast.session import work_dir

BLOCK_IDS = 1 << 20
SAMPLE_EVERY = 256
REMEMBERED_WORDS = 1_000_000
BETWEEN_WORDS = np.isin(np.arange(256), [10, 32])
JOINED_WORDS = 256
PIECE_END = "</w>"
# Letters, and perhaps ASCII punctuation after them, which is a piece of its own.
PLAIN_WORD = re.compile(r"[^\W\d_]+([!-/:-@\[-`{-~]*)")
BLOCK_SCHEMA = ("part int, part_start long, n_ids long, id_bytes int, ids binary, doc_ids array<long>, "
                "low_bits int, low binary, high binary, samples array<int>")


class Boundaries:
    """Elias-Fano coded ascending integers; the i-th is read back with ``select(i)``."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: Iterable[int]):
        self.low_bits, self.low, self.high, self.samples = low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(ones[-1] + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE_EVERY].tolist())

    def low_part(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        word = int.from_bytes(self.low[first // 8:last // 8 + 1], "little")
        return word >> first % 8 & (1 << self.low_bits) - 1

    def select(self, i: int) -> int:
        """The i-th value: step through the unary part from the nearest sampled one."""
        at, left = self.samples[i // SAMPLE_EVERY], i % SAMPLE_EVERY
        byte, seen = at // 8, (self.high[at // 8] >> at % 8 << at % 8)
        while left >= seen.bit_count():
            left -= seen.bit_count()
            byte += 1
            seen = self.high[byte]
        for _ in range(left):
            seen &= seen - 1
        one = byte * 8 + (seen & -seen).bit_length() - 1
        return (one - i) << self.low_bits | self.low_part(i)

    def all(self, count: int) -> np.ndarray:
        """All ``count`` values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:count * self.low_bits]
        low = bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(count)) << self.low_bits) | low


class WordEncoder:
    """Token ids of whole texts.  White space never joins a token here, so each distinct word is encoded once.

    Words are known by their 64-bit hashes, kept in ascending order in ``known``; ``begins`` and ``counts`` say
    where a word's ids lie in ``ids``.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Tokens that end a piece, as long as the vocabulary lets every piece end with one.
        last = {i: token for token, i in self.tokenizer.get_vocab(False).items() if token.endswith(PIECE_END)}
        self.ends_piece = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_piece[list(last)] = sum(len(token) == len(PIECE_END) + 1 for token in last.values()) == 256
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, self.dtype)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def single_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for c in coded for i in c], dtype=self.dtype), np.array([len(c) for c in coded], dtype=np.int64)

    def joined_ids(self, words: list[str], pieces: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """As ``single_ids``, from one text of all words, where each word has at least its number of ``pieces``.

        If the text has no more pieces than that, every word has exactly its number, which tells the words apart.
        Otherwise each half of the words is tried by itself.
        """
        coded, = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids, last = np.array(coded.ids, dtype=self.dtype), np.cumsum(pieces)
        ends = np.flatnonzero(self.ends_piece[ids]) + 1
        if len(words) == 1:
            return ids, np.array([len(ids)], dtype=np.int64)
        if len(ends) != last[-1]:
            half = len(words) // 2
            (a, m), (b, n) = self.joined_ids(words[:half], pieces[:half]), self.joined_ids(words[half:], pieces[half:])
            return np.append(a, b), np.append(m, n)
        return ids, np.diff(ends[last - 1], prepend=0)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = [PLAIN_WORD.fullmatch(w) for w in words]
        joined, others = [i for i, m in enumerate(plain) if m], [i for i, m in enumerate(plain) if not m]
        coded = [self.single_ids([words[i] for i in others])]
        for at in range(0, len(joined), JOINED_WORDS):
            some = joined[at:at + JOINED_WORDS]
            coded.append(self.joined_ids([words[i] for i in some], [1 + bool(plain[i][1]) for i in some]))
        counts = np.concatenate([c for _, c in coded])
        hashes, begins = hashes[others + joined], len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in coded]])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.begins, self.counts = np.insert(self.begins, at, begins[order]), np.insert(self.counts, at, counts[order])

    def places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every word's place among the known words, and each text's first word (with the end)."""
        hashes, rows, starts = word_hashes(data, offsets, BETWEEN_WORDS, CASED_CODES)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            begins = starts[first[new]]
            stops = np.sort(np.append(np.flatnonzero(BETWEEN_WORDS[data]), offsets[1:]))
            ends = stops[np.searchsorted(stops, begins, "right")]
            whole = data.tobytes()
            self.learn(distinct[new], [whole[a:b].decode() for a, b in zip(begins.tolist(), ends.tolist())])
            at = np.searchsorted(self.known, distinct)
        return at[which], rows

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """Ids of each text followed by the end id."""
        for _, data, offsets in text_slices(texts):
            words, rows = self.places(data, offsets)
            counts = self.counts[words]
            after = np.append(0, np.cumsum(counts))
            ids = self.ids[np.repeat(self.begins[words] - after[:-1], counts) + np.arange(after[-1])]
            ids = np.insert(ids, after[rows[1:]], end_id)
            ends = (after[rows] + np.arange(len(rows))).tolist()
            yield from (ids[a:b].tobytes() for a, b in zip(ends, ends[1:]))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks beside this one use the other cores
    return WordEncoder(vocabulary)


def block(part: int, start: int, dtype: np.dtype, doc_ids: list[int | None], ids: list[bytes]) -> dict:
    joined = b"".join(ids)
    ends = np.cumsum([0] + [len(x) // dtype.itemsize for x in ids])
    coded = Boundaries.encode(ends)
    return {"part": part, "part_start": start, "n_ids": int(ends[-1]), "id_bytes": dtype.itemsize, "ids": joined,
            "doc_ids": doc_ids, "low_bits": coded.low_bits, "low": coded.low, "high": coded.high,
            "samples": coded.samples}


ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
    ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()),
    ("high", pa.binary()), ("samples", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int) -> None:
    """Encode ``text`` and write the blocks of all documents in ascending ``doc_id`` order to ``path``.

    Documents are dealt out by ranges of (doc_id, text digest), so equal ids may spread over tasks.
    Null ids come first; null texts hold the end id alone.  An empty table gives a folder without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, coded in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text"), end_id)):
                doc_ids.append(doc_id)
                ids.append(coded)
                held += len(coded) // own.dtype.itemsize
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([block(part, start, own.dtype, doc_ids, ids)], ARROW_BLOCK)
                    doc_ids, ids, start, held = [], [], start + held, 0
        if ids:
            yield pa.RecordBatch.from_pylist([block(part, start, own.dtype, doc_ids, ids)], ARROW_BLOCK)

    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
         .mapInArrow(blocks, BLOCK_SCHEMA).write.mode("overwrite").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds unsigned 32-bit little-endian integers.  The totals of the write tasks, one number per
    task, are summed on the driver to give each part its offset.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    offsets, total = {}, 0
    for row in files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        offsets[row.part] = total
        total += row.n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                count = len(row["doc_ids"]) + 1
                ends = Boundaries(row["low_bits"], row["low"], row["high"], row["samples"]).all(count)
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                first = offsets[row["part"]] + row["part_start"]
                cuts = pa.py_buffer((ends * 4).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + first), pa.array(np.diff(ends)),
                     pa.Array.from_buffers(pa.binary(), count - 1, [None, cuts, pa.py_buffer(ids.tobytes())])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return where each one lies.

    Columns: doc_id, start, n_tokens (end id 1 included), ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    path = os.path.join(out_dir or work_dir(spark, "token-files"), "blocks")
    write_token_files(landed(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), 1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
