"""Conversations as one training text each, with a loss mask aligned by token offsets.

A conversation is rendered once and encoded once.  The tokens under the assistant's
texts are found by binary search of the turns' spans in the sorted token offsets.
Control strings inside a text get a backslash after their first character, so a
text can never open or close a turn, and reading back removes it again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlecast.llm.storage import tokenizer_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
ENCODED_AT_ONCE = 1 << 16  # characters
READ_AT_ONCE = 256  # conversations
FORMATTED = "struct<formatted: string, token_ids: array<int>, loss_mask: array<boolean>, loss_spans: array<array<int>>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=2)
def chat_tokenizer(vocabulary: bytes):
    """The tokenizer with this template's marks as tokens of their own and offsets that keep leading spaces."""
    from tokenizers import Tokenizer, processors
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each of its threads would keep memory of its own
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the assistant's texts in it, in order."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
        text = escape(turn["text"] or "")
        if turn["role"] == "assistant" and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def masked(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[list[int]]]:
    """Which tokens lie in a span, and the characters that those tokens cover, one piece per span."""
    mask, covered = np.zeros(len(offsets), dtype=bool), []
    for start, stop in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        last = np.searchsorted(offsets[:, 0], stop, "left")
        if first < last:
            mask[first:last] = True
            covered.append([max(start, int(offsets[first, 0])), min(stop, int(offsets[last - 1, 1]))])
    return mask, covered


def encoded(rendered: list[tuple[str, list[tuple[int, int]]]], vocabulary: bytes) -> pa.Array:
    """The structs of ``format_turns`` for rendered conversations."""
    coded = chat_tokenizer(vocabulary).encode_batch([text for text, _ in rendered], add_special_tokens=False)
    ids, masks, covered = [], [], []
    for (_, spans), tokens in zip(rendered, coded):
        mask, own = masked(np.array(tokens.offsets, dtype=np.int64).reshape(-1, 2), spans)
        ids.append(np.array(tokens.ids, dtype=np.int32))
        masks.append(mask)
        covered.append(own)
    ends = pa.array(np.cumsum([0] + [len(i) for i in ids]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([text for text, _ in rendered], pa.string()),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(masks))),
         pa.array(covered, pa.list_(pa.list_(pa.int32())))],
        ["formatted", "token_ids", "loss_mask", "loss_spans"])


def formed(conversations: pa.Array, vocabulary: bytes) -> pa.Array:
    """Render and encode conversations.

    An encoding takes about 100 times the memory of its text, so only some are held at a time.
    """
    parts, held, size = [], [], 0
    for i in range(len(conversations)):
        held.append(render(conversations[i].as_py()))
        size += len(held[-1][0])
        if size >= ENCODED_AT_ONCE or i == len(conversations) - 1:
            parts.append(encoded(held, vocabulary))
            held, size = [], 0
    return pa.concat_arrays(parts)


def format_turns(turns: Column, vocabulary: bytes) -> Column:
    """Struct of the formatted text, its token ids, the loss mask per token and the character spans under it."""
    @F.arrow_udf(FORMATTED)
    def form(conversations: pa.Array) -> pa.Array:
        return formed(conversations, vocabulary)
    return form(turns)


def format_conversations(conversations: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per conv_id with ``chat``, the struct of ``format_turns``.

    Turns are ordered by turn, role and text; null roles and texts are empty, repeated rows are repeated
    turns, and rows without a conv_id form one conversation.  A conversation must fit a task's memory.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", format_turns(F.col("turns"), vocabulary).alias("chat"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``turns`` (role and text) and ``loss_text``, all text under the loss mask."""
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, loss_text: string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        parts = []
        for at in range(0, len(texts), READ_AT_ONCE):
            some = zip(texts.slice(at, READ_AT_ONCE).to_pylist(), spans.slice(at, READ_AT_ONCE).to_pylist())
            rows = [{"turns": [{"role": unescape(r), "text": unescape(t)} for r, t in TURNS.findall(text)],
                     "loss_text": "".join(unescape(text[a:b]) for a, b in own)} for text, own in some]
            parts.append(pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())])))
        return pa.concat_arrays(parts)
    return formatted.select("conv_id", "chat", read("chat.formatted", "chat.loss_spans").alias("back")).select(
        "conv_id", "chat", "back.*")


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of the turns and of the text under loss."""
    chats = format_conversations(conversations, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    back = read_conversations(chats)
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("chat.formatted").cast("long").alias("formatted_chars"))
