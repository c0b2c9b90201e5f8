"""SentencePiece BPE encoding and decoding by backtracking over longest matches.

A token sequence is the merge result of a word exactly when every token merges
to itself and every adjacent pair merges to that pair.  So the encoder walks a
word from the left, takes the longest vocabulary match that is compatible with
the token before it, and steps back where no match fits; a flag per position
remembers dead ends, so each position fails at most once.

Pieces never hold a word-start mark after another character, hence words are
encoded independently and the ids of short words are remembered per Python worker.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed, tokenizer_file

MARK = "▁"  # stands for a space in the vocabulary
SEGMENTS = re.compile(f"{MARK}+[^{MARK}]*")
REMEMBERED_CHARS = 48
REMEMBERED_WORDS = 1_000_000
NEVER = float("inf")


class PieceEncoder(dict):
    """Maps a word to its ids as int32 bytes; missing words are encoded on demand.

    A key that starts with a mark or a line break is taken as it stands, any other follows one space.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        self.end_id = sp.eos_id()
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        self.spelled = [b""] * len(every)
        for i in plain:
            self.spelled[i] = sp.id_to_piece(i).encode()
        for b, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([b])
        self.spelled[sp.unk_id()] = " ⁇ ".encode()
        whole = {p for p in self.ids if len(p) == 1 or self.merge(p) == [p]}
        self.matches = ahocorasick.Automaton()
        for piece in whole:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        # The next shorter match at the same place: the longest proper prefix that is a piece too.
        self.shorter = {p: next((n for n in range(len(p) - 1, 0, -1) if p[:n] in whole), 0) for p in whole}
        self.lines_apart = not any("\n" in p for p in self.ids)
        self.fits: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The defining procedure: join the adjacent pair of best rank, leftmost first, until none is left."""
        if len(text) > 64:
            return self.merge_long(text)
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, NEVER) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], NEVER)
        return parts

    def merge_long(self, text: str) -> list[str]:
        """The same with a queue, for texts whose repeated scans would grow with the square of their length."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = [(self.rank[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.rank]
        heapq.heapify(queue)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i] if parts[i] is not None else len(parts)
            if j == len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self.rank:
                    heapq.heappush(queue, (self.rank[pair], left, pair))
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        pair = self.ids.get(left, -1) << 32 | self.ids.get(right, -1)
        if pair < 0:
            return True  # nothing merges with a character outside the vocabulary
        fits = self.fits.get(pair)
        if fits is None:
            if len(self.fits) >= REMEMBERED_WORDS:
                self.fits.clear()
            fits = self.fits[pair] = self.merge(left + right) == [left, right]
        return fits

    def longest(self, word: str, at: int) -> int:
        """Length of the longest piece that starts at ``at``; a character outside the vocabulary stays alone."""
        if at < len(word):
            for end, length in self.matches.iter_long(word, at):
                return length if end - length + 1 == at else 1
        return 1

    def backtrack(self, word: str) -> list[str]:
        longest = {end - length + 1: length for end, length in self.matches.iter_long(word)}
        dead = bytearray(len(word) + 1)
        path: list[str] = []
        at, length = 0, longest.get(0, 1)
        while at < len(word):
            while length:
                piece = word[at:at + length]
                if not dead[at + length] and (not path or self.compatible(path[-1], piece)):
                    break
                length = self.shorter.get(piece, 0)
            if length:
                path.append(piece)
                at += length
                length = longest.get(at) or self.longest(word, at)
            else:
                dead[at] = 1
                piece = path.pop()
                at -= len(piece)
                length = self.shorter.get(piece, 0)
        return path

    def __missing__(self, key: str) -> bytes:
        word = key if key[:1] in (MARK, "\n") and key else MARK + key
        # In runs of spaces all merges rank alike and only their order decides, so they are merged outright.
        pieces = self.merge(word) if word.startswith(MARK * 2) or word == MARK else self.backtrack(word)
        ids = array("i")
        for piece in pieces:
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        found = ids.tobytes()
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of one text as int32 bytes, with the end id."""
        return b"".join(map(self.__getitem__, self.words(text))) + array("i", [self.end_id]).tobytes()

    def words(self, text: str) -> list[str]:
        """Keys of the parts that no piece crosses: words, with the mark only where several spaces meet."""
        if not text:
            return []
        body = text.lstrip(" ")
        if not body or "  " in body or " \n" in text or text[-1] == " " or MARK in text or not self.lines_apart:
            return SEGMENTS.findall(MARK + text.replace(" ", MARK))
        keys = body.replace("\n", " \n").split(" ")
        if len(body) < len(text):
            keys[0] = MARK * (len(text) - len(body) + 1) + keys[0]
        return keys

    def decode(self, ids: list[int]) -> str:
        """Text of one id list; the first piece loses its word-start mark, control ids vanish."""
        raw = b"".join(map(self.spelled.__getitem__, ids))
        return raw.decode(errors="one-by-one").removeprefix(MARK).replace(MARK, " ")


codecs.register_error("one-by-one", lambda e: ("�", e.start + 1))


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker and model."""
    return PieceEncoder(model)


def id_lists(found: list[bytes]) -> pa.Array:
    """An Arrow list array from the int32 bytes of each row's ids."""
    ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def encode_pieces(text: Column, model: bytes) -> Column:
    """Token ids of a text column, ending with the end id; null and empty texts hold the end id alone."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        return id_lists([own.encode(t.as_py() or "") for t in texts])
    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of a column of token ids; null for null.  Ids outside the vocabulary fail the job."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = encoder(model)
        return pa.array([None if x.values is None else own.decode(x.values.to_pylist()) for x in lists], pa.string())
    return decode(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of ``token_ids`` and the ``decoded`` text read back from them, made in one pass over the data."""
    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        found = [own.encode(t.as_py() or "") for t in texts]
        decoded = pa.array([own.decode(np.frombuffer(x, np.int32).tolist()) for x in found], pa.string())
        return pa.StructArray.from_arrays([id_lists(found), decoded], ["token_ids", "decoded"])
    return both(text)


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests of both.

    Columns: doc_id, n_tokens (end id included), ids_sha256 (decimal ids joined by one space), decoded_sha256.
    """
    docs = landed(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", round_trip(F.col("text"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir)).alias("c"))
    return coded.select(
        "doc_id", F.size("c.token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("c.token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"))
