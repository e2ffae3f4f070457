"""Count the tokens of texts without keeping the tokens.

Long texts are cut where no token can reach across, and the pieces of many texts are encoded in batches of
about the same number of bytes. So a task's memory depends neither on the length of a text nor on how many texts come
at once, and one very long text isn't encoded in one go.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.common import table

VOCABULARY = "piece_bpe_32k.model"

PIECE_CHARS = 8_192
"""Texts are cut at the first safe place from this many characters on."""
BATCH_BYTES = 1 << 20

CONTEXT_TOKENS = 4_096

SPACE = "▁"
"""How the vocabulary writes a space."""


class Encoder:
    """A byte-pair vocabulary, and the pairs of characters that stand side by side in its tokens.

    Merges only ever build tokens. Between two characters that are neighbours in no token, the text can be cut
    without changing any. The vocabulary must not normalise texts, other than to put a space before them.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        tokens = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.neighbours = {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}
        # A line feed merges with nothing. Put before a piece, it keeps the model's own space away from the text.
        self.lead = len(self.model.encode("\n"))

    def safe(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.neighbours

    def pieces(self, text: str, size: int = PIECE_CHARS) -> Iterator[str]:
        """The text in pieces of about `size` characters; longer ones only where no cut is safe."""
        begin = 0
        while len(text) - begin > size:
            end = begin + size
            while end < len(text) and not self.safe(text, end):
                end += 1
            yield text[begin:end] if begin == 0 else "\n" + text[begin:end]
            begin = end
        if begin < len(text):
            yield text[begin:] if begin == 0 else "\n" + text[begin:]

    def lengths(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, encoded batch by batch."""
        total = [0] * len(texts)
        batch, owners, weight = [], [], 0

        def encode() -> None:
            for owner, tokens in zip(owners, self.model.encode(batch, num_threads=1)):
                total[owner] += len(tokens)

        for i, text in enumerate(texts):
            for k, piece in enumerate(self.pieces(text)):
                batch.append(piece)
                owners.append(i)
                weight += len(piece.encode())
                total[i] -= self.lead if k else 0
                if weight >= BATCH_BYTES:
                    encode()
                    batch, owners, weight = [], [], 0
        encode()
        return total


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = encoder(path).lengths(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(lengths, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens) of every document.

    `vocabulary` is a sentencepiece model file, by default the one in the folder that TOKENIZER_DIR names. Tokens are
    those of the plain text: none mark its begin or end, and strings like `<s>` are ordinary text. A null text counts
    as empty and has no tokens. Repeated rows are counted each, columns other than doc_id and text are not read, and an
    empty table gives an empty result.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_count(vocabulary), f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document of the corpus, and whether it exceeds a context of 4,096."""
    return count_tokens(table(spark, folder, "documents"))
