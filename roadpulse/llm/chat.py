"""Format conversations for training as a packed prefix tree.

Conversations that begin with the same turns share them: sorted by their turns, they form a tree in
depth-first order, and each branch is emitted once. A pack is one token sequence. Each segment (turn) in it knows
its position in its conversation and the token intervals of its ancestors, the only tokens it may attend to.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the tokenizer's files split text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

OPEN, CLOSE = {True: "<s>", False: "[INST]"}, {True: "</s>", False: "[/INST]"}
"""What stands around an assistant's turn, and around any other turn."""

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")

PACK_TOKENS = 65_536

SEGMENT = (
    "struct<begin:int,text_begin:int,text_end:int,end:int,position:int,loss:boolean,"
    "ancestors:array<struct<begin:int,end:int>>>"
)
PACK = f"tokens array<int>, positions array<int>, segments array<{SEGMENT}>, conversations array<struct<conv_id:long,path:array<int>>>"
DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into strings that already have some."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns in order, and path, a hash of each turn with all before it.

    Null roles and texts count as empty. Rows of one turn number are ordered by role and text.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    whole = turns.select("conv_id", "turn", text("role"), text("text")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    path = F.aggregate("turns", F.array().cast("array<bigint>"), lambda p, t: F.array_append(
        p, F.xxhash64(F.get(p, F.size(p) - 1), t["role"], t["text"])))
    return whole.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turns", path.alias("path"))


class _Pack:
    def __init__(self) -> None:
        self.tokens, self.positions, self.segments, self.conversations = [], [], [], []

    def add(self, turn: dict, above: int | None, encoder: tiktoken.Encoding) -> int:
        """Append a turn below the segment `above`; returns its segment's number."""
        ours = turn["role"] == "assistant"
        role = turn["role"].replace("\\", "\\\\").replace("\n", "\\n")
        pieces = [encoder.encode_ordinary(x) for x in (
            OPEN[ours] + escape(role) + "\n", escape(turn["text"]), CLOSE[ours])]
        begin = len(self.tokens)
        position, ancestors = 0, []
        if above is not None:
            parent = self.segments[above]
            position = self.positions[parent["end"] - 1] + 1
            # The parent sees its own ancestors; if the last of them ends where it begins, both are one interval.
            *ancestors, last = parent["ancestors"] or [{"begin": parent["begin"], "end": parent["begin"]}]
            if last["end"] != parent["begin"]:
                ancestors.append(last)
                last = parent
            ancestors.append({"begin": last["begin"], "end": parent["end"]})
        for piece in pieces:
            self.tokens += piece
        end = len(self.tokens)
        self.positions += range(position, position + end - begin)
        text_begin = begin + len(pieces[0])
        self.segments.append({
            "begin": begin, "text_begin": text_begin, "text_end": text_begin + len(pieces[1]), "end": end,
            "position": position, "loss": ours, "ancestors": ancestors})
        return len(self.segments) - 1

    def row(self) -> dict:
        return vars(self)


_INTERVAL = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
_PACK_SCHEMA = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("segments", pa.list_(pa.struct([
        *((n, pa.int32()) for n in ("begin", "text_begin", "text_end", "end", "position")),
        ("loss", pa.bool_()), ("ancestors", pa.list_(_INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("path", pa.list_(pa.int32()))]))),
])


def _packed(vocabulary: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        pack, open_ = _Pack(), []  # open_: (hash, segment) of the last conversation's turns
        for batch in batches:
            for row in batch.to_pylist():
                if len(pack.tokens) >= limit or len(pack.conversations) >= limit:
                    yield pa.RecordBatch.from_pylist([pack.row()], _PACK_SCHEMA)
                    pack, open_ = _Pack(), []
                same = 0
                while same < min(len(open_), len(row["path"])) and open_[same][0] == row["path"][same]:
                    same += 1
                del open_[same:]
                for h, turn in zip(row["path"][same:], row["turns"][same:]):
                    open_.append((h, pack.add(turn, open_[-1][1] if open_ else None, encoder)))
                pack.conversations.append({"conv_id": row["conv_id"], "path": [s for _, s in open_]})
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], _PACK_SCHEMA)
    return run


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, limit: int = PACK_TOKENS) -> DataFrame:
    """Packs of about `limit` tokens, each with its segments and, for each conversation, its path of segments.

    `turns` has conv_id, turn, role and text. `vocabulary` is the path of a tiktoken rank file, by default the
    one in the folder that TOKENIZER_DIR names. An empty table gives no packs.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    # Range partitions keep the order; a very common beginning spreads over several of them.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turn_paths(turns).repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(_packed(vocabulary, limit), PACK)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    ours = formatted.startswith(OPEN[True])
    role, _, text = formatted[len(OPEN[ours]) : len(formatted) - len(CLOSE[ours])].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def _read(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for pack in batch.to_pylist():
                tokens, segments = pack["tokens"], pack["segments"]
                text = lambda a, b: encoder.decode_bytes(tokens[a:b]).decode()
                whole = [text(s["begin"], s["end"]) for s in segments]
                turns = [parse_turn(x) for x in whole]
                loss = [unescape(text(s["text_begin"], s["text_end"])) if s["loss"] else "" for s in segments]
                rows = []
                for c in pack["conversations"]:
                    under = "".join(loss[i] for i in c["path"])
                    said = "".join(f"{turns[i][0]}\n{turns[i][1]}\n" for i in c["path"])
                    rows.append((
                        c["conv_id"], len(c["path"]), hashlib.sha256(said.encode()).hexdigest(), len(under),
                        hashlib.sha256(under.encode()).hexdigest(), sum(len(whole[i]) for i in c["path"])))
                names = [x.split()[0] for x in DIGEST.split(", ")]
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
    return run


def read_back(packs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What a trainer sees of every conversation, decoded from its tokens: turns, text under loss, length."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    read = F.transform("segments", lambda s: F.struct(
        *[s[c].alias(c) for c in ("begin", "text_begin", "text_end", "end", "loss")]))
    return packs.select("tokens", read.alias("segments"), "conversations").mapInArrow(_read(vocabulary), DIGEST)
