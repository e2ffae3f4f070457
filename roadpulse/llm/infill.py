"""Turn documents into fill-in-the-middle examples, and back.

A document is a piece table: descriptors that name stretches of buffers that never change, the text and the
sentinels. Cutting splits a descriptor, an arrangement permutes the parts, and the inverse permutation
restores them. Text is copied only when an example is written out.

Every part stands behind its own sentinel. In the form `psm` the parts come as prefix, suffix, middle; in the
form `spm` as suffix, prefix, middle. `plain` leaves a text as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import table

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = 0, 1, 2
"""Parts of a text, numbered by the place of their sentinels."""
SENTINEL_BYTES = 3
TEXT_ORDER = (PREFIX, MIDDLE, SUFFIX)
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

FLUSH_BYTES = 64 << 20
"""Rows are passed on at least this often, so that a batch of long texts is never held twice as a whole."""

EXAMPLE = "n long, form string, prefix_chars long, middle_chars long, text string, sha256 string"


class Piece(NamedTuple):
    """Bytes `begin` to `end` of a buffer."""

    buffer: memoryview
    begin: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """This piece in parts that end at the given places of the buffer and at its own end."""
        bounds = (self.begin, *places, self.end)
        return [Piece(self.buffer, a, b) for a, b in zip(bounds, bounds[1:])]

    @property
    def view(self) -> memoryview:
        return self.buffer[self.begin : self.end]


MARKS = Piece(memoryview(SENTINELS), 0, len(SENTINELS)).cut(3, 6)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces say, streamed from their buffers."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.view)
    return state.hexdigest()


def chars(piece: Piece) -> int:
    """Code points: bytes that don't continue one."""
    return int(np.count_nonzero(np.frombuffer(piece.view, np.uint8) & 0xC0 != 0x80))


def line_ends(text: bytes) -> np.ndarray:
    """Where the lines of a text end, line feeds included; the last one may lack its own."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend only on the seed and the document's id."""
    word = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(word[i : i + 8], 16) for i in range(0, 32, 8))


def arrange(parts: dict[int, Piece], form: str) -> list[Piece]:
    """The parts in the order of the form, each behind its sentinel."""
    return [piece for part in ARRANGEMENTS[form] for piece in (MARKS[part], parts[part])]


def rearranged(example: bytes, form: str) -> list[Piece]:
    """The pieces of an example in the order of its document, without sentinels."""
    whole = Piece(memoryview(example), 0, len(example))
    if form == "plain":
        return [whole]
    order = ARRANGEMENTS[form]
    begins = [example.index(MARKS[part].view) for part in order]
    found = dict(zip(order, whole.cut(*begins)[1:]))
    return [Piece(p.buffer, p.begin + SENTINEL_BYTES, p.end) for p in map(found.get, TEXT_ORDER)]


def _batches(rows: Iterator[tuple[tuple, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, given with their bytes, as record batches of bounded size."""
    held, weight = [], 0
    for row, size in rows:
        held.append(row)
        weight += size
        if weight >= FLUSH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _cut(seed: int, percent: int, spm_percent: int):
    def example(doc_id: object, text: bytes) -> tuple:
        ends = line_ends(text)
        n = len(ends)
        first, second, whether, which = draws(seed, doc_id)
        whole = Piece(memoryview(text), 0, len(text))
        if not text or any(mark.view in text for mark in MARKS) or whether % 100 >= percent:
            return n, "plain", None, None, text, digest([whole])
        form = "spm" if which % 100 < spm_percent else "psm"
        places = [int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1)))]
        parts = dict(zip(TEXT_ORDER, whole.cut(*places)))
        pieces = arrange(parts, form)
        return n, form, chars(parts[PREFIX]), chars(parts[MIDDLE]), b"".join(p.view for p in pieces), digest(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("doc_id", batch.column("doc_id").type), ("n", pa.int64()), ("form", pa.string()),
                                ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("text", pa.binary()),
                                ("sha256", pa.string())])
            texts = (value.as_py() for value in batch.column("text"))
            rows = (((i, *example(i, t)), len(t)) for i, t in zip(batch.column("doc_id").to_pylist(), texts))
            yield from _batches(rows, schema)
    return run


def examples(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One fill-in-the-middle example for each document: doc_id, n (lines), form, prefix_chars, middle_chars, text, sha256.

    Texts are cut between lines at two places drawn from `seed` and doc_id, so reruns agree, and rows that repeat an id
    and its text give the same example. `percent` of the documents are rearranged, `spm_percent` of those in the form
    `spm`. Null and empty texts and those that hold a sentinel stay `plain`, with null chars. Texts of any length are
    cut whole. Other columns are not read, and an empty table gives no examples.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = rows.mapInArrow(_cut(seed, percent, spm_percent), f"doc_id {id_type}, {EXAMPLE.replace('text string', 'text binary')}")
    return found.withColumn("text", F.col("text").cast("string"))


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [n for n in batch.schema.names if n != "text"]
        at = 0
        schema = pa.schema([("text", pa.binary()), ("sha256", pa.string())])

        def rows() -> Iterator[tuple[tuple, int]]:
            for value, form in zip(batch.column("text"), batch.column("form")):
                text = value.as_py()
                pieces = rearranged(text, form.as_py())
                yield (b"".join(p.view for p in pieces), digest(pieces)), len(text)

        for done in _batches(rows(), schema):
            same = batch.select(kept).slice(at, len(done))
            at += len(done)
            yield pa.RecordBatch.from_arrays([*same.columns, *done.columns], [*kept, "restored", "restored_sha256"])


def restore(made: DataFrame) -> DataFrame:
    """The documents behind examples, from their text and form alone: `restored` and `restored_sha256` replace `text`."""
    kept = [c for c in made.columns if c != "text"]
    types = ", ".join(f"{c} {made.schema[c].dataType.simpleString()}" for c in kept)
    rows = made.withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(_restore, f"{types}, restored binary, restored_sha256 string").withColumn(
        "restored", F.col("restored").cast("string"))


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an example, by digests of the example and of the text restored from it."""
    return restore(examples(table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"), "restored_sha256")
