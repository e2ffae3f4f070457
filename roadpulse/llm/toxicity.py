"""Toxicity of texts whose words may be disguised: 1d10t, i d i o t, iiidiot, s.c.u.m.

A disguised word is read as the output of a noisy channel. Each of its characters could stand for some letters
or for none; the most probable reading under a character language model of the corpus is found with
Viterbi's algorithm. Words as written and as restored are then scored by a linear model over whole
words and their beginnings, learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import ftrl
from roadpulse.llm.common import land, small_if_proven, table
from roadpulse.llm.language import held_out

SAMPLE = 8000
"""Labelled texts to learn from, at most about as many."""

FEATURES = 2**22
SYMBOLS = 64
CHUNK = 2_000_000
TOXIC_FROM = 0.7

# Letters that a character can stand for, besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
BETWEEN = " .-_*~"
DISGUISE_COST, DROP_COST = 1.0, 0.5

_BEFORE = re.compile(r"[^\w@$!|+(€]*")
_AFTER = re.compile(r"\W*")
_LETTER = re.compile(r"[^\W\d_]")
_READABLE = re.compile(r"[^\W_]|[@$!]")
_PLAIN = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"(.)\1\1")
_SIGNS = "".join(c for c in STANDS_FOR if not c.isalnum())
_ONE = rf"(?:[^\W_]|[{re.escape(_SIGNS)}])"
_SPACED = re.compile(rf"(?<!\S)(?:{_ONE} +){{3,}}{_ONE}(?!\S)")


def symbol(letter: str) -> int:
    """A letter's place in the language model: a-z have their own, others share the rest; 0 is a gap."""
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + ord(letter) % (SYMBOLS - 27) if letter.isalpha() else 0


class Model(NamedTuple):
    chars: np.ndarray
    """Log probability of a symbol after two others."""
    weights: dict[int, float]
    bias: float


def _char_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = np.array([symbol(chr(i).lower()[0]) for i in range(0x3000)], np.int64)
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        held, size = [], 0
        for text in [*batch.column(0).to_pylist(), None]:
            if text is not None:
                held.append(text)
                size += len(text)
            if held and (text is None or size >= CHUNK):
                code = np.frombuffer(" ".join(held).encode("utf-32-le", "replace"), np.uint32)
                s = np.r_[0, place[np.where(code < len(place), code, 0)], 0]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
                held, size = [], 0
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["gram", "times"])


def char_model(docs: DataFrame) -> np.ndarray:
    """Character trigram model of all texts; unseen trigrams fall back on the pair's shorter context."""
    rows = docs.select("text").mapInArrow(_char_counts, "gram int, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    found = rows.toArrow()  # at most SYMBOLS^3 rows
    count = np.zeros(SYMBOLS**3)
    count[found["gram"].to_numpy()] = found["times"].to_numpy()
    count = count.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pair = count.sum(0) + 0.1
    short = pair / pair.sum(1, keepdims=True)
    return np.log((count + 5 * short) / (count.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore(disguised: str, chars: np.ndarray) -> str:
    """The most probable word behind a disguised one, by Viterbi's algorithm over pairs of letters.

    A space is a gap within a word or the end of one, so letters with spaces between them may give several words.
    """
    # Two symbols and the last letter -> cost and word. A word is a pair of the word before and its last letter, so that
    # each step takes the same time however long the word is.
    best: dict[tuple, tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
    for c in disguised:
        choices = [(c, 0.0)] if c.isalpha() else []
        choices += [(x, DISGUISE_COST) for x in STANDS_FOR.get(c, "")]
        after: dict[tuple, tuple[float, tuple | None]] = {}

        def offer(state: tuple, cost: float, word: tuple | None) -> None:
            if state not in after or cost < after[state][0]:
                after[state] = cost, word

        for (a, b, last), (cost, word) in best.items():
            for letter, more in choices:
                s = symbol(letter)
                offer((b, s, letter), cost + more - float(chars[a, b, s]), (word, letter))
                if letter == last:  # a stretched letter
                    offer((a, b, last), cost + more + DROP_COST, word)
            if c in BETWEEN or not choices:
                offer((a, b, last), cost + DROP_COST, word)
            if c == " " and last != " ":
                offer((b, 0, " "), cost - float(chars[a, b, 0]), (word, " "))
        best = after
    _, (_, word) = min(best.items(), key=lambda x: (x[1][0] - float(chars[x[0][0], x[0][1], 0]), x[0]))
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def is_suspect(token: str) -> bool:
    """Whether a letter stands with another letter, or with a character that can stand for one."""
    return bool(_LETTER.search(token)) and next(islice(_READABLE.finditer(token), 1, None), None) is not None


def readings(token: str, chars: np.ndarray) -> tuple[str, ...]:
    """The words that a token between spaces may hold: as written, and restored if it looks disguised."""
    token = token.lower()
    token = token[_BEFORE.match(token).end() :]
    token = token[: len(token) - _AFTER.match(token[::-1]).end()]
    plain = _PLAIN.findall(token)
    if len(plain) == 1 and plain[0] == token and not _REPEATED.search(token):
        return (token,)
    if not is_suspect(token):
        return tuple(plain)
    return tuple(dict.fromkeys([*plain, restore(token, chars)]))


def text_words(text: str | None, chars: np.ndarray, known: dict[str, tuple[str, ...]]) -> set[str]:
    """All distinct words of a text, restored ones included. `known` remembers the readings of tokens."""
    text = text or ""
    tokens = text.split()
    out = set()
    for token in set(tokens):
        found = known.get(token)
        if found is None:
            if len(known) > 300_000:
                known.clear()
            found = known[token] = readings(token, chars)
        out.update(found)
    if sum(len(t) == 1 for t in tokens) > 3:
        for m in _SPACED.finditer(text):
            run = m[0].lower()
            # A sign at the end may be punctuation or a letter.
            for spaced in {run, run.rstrip(_SIGNS + " ")}:
                if any(c.isalnum() for c in spaced):
                    out.update(restore(spaced, chars).split())
    return out


def word_features(word: str) -> list[int]:
    """The word itself and its beginnings of four to seven letters, hashed."""
    parts = [word, *(word[:k] + "-" for k in range(4, 8) if len(word) > k)]
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def _sampled(chars: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            at, times = [], []
            for text in batch.column("text").to_pylist():
                count = Counter(f for w in text_words(text, chars, known) for f in word_features(w))
                at.append(np.fromiter(count, np.int32, len(count)))
                times.append(np.fromiter(count.values(), np.int16, len(count)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(at, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int16()))],
                ["toxic", "features", "times"])
    return run


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, support: int = 5) -> Model:
    """Count characters over all of `docs`; learn word weights from about `sample` rows of `labels`.

    `labels` has doc_id and toxic (0 or 1; null rows are left out, the higher of repeated ones counts).
    Without labels of both kinds every text scores the same.
    """
    chars = char_model(docs)
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = F.lit(1_000_000.0 * sample / max(1, marked.count()))
    picked = land(marked.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share), "toxicity")
    rows = docs.select("doc_id", "text").join(small_if_proven(picked), "doc_id").select("toxic", "text")
    found = rows.mapInArrow(_sampled(chars), "toxic int, features array<int>, times array<smallint>").toArrow()
    label = found["toxic"].to_numpy()
    if len(set(label.tolist())) < 2:
        return Model(chars, {}, 4.0 if len(label) and label[0] else -4.0)
    seen = np.zeros((2, FEATURES), np.int32)
    data = [(np.asarray(a.values), np.asarray(t.values)) for a, t in zip(found["features"], found["times"])]
    for (at, _), y in zip(data, label):
        seen[int(y), at] += 1
    # Only features that stand in toxic texts clearly more often than elsewhere take part.
    rate = (seen + 0.5) / np.bincount(label, minlength=2)[:, None]
    useful = np.flatnonzero((seen[1] >= support) & (rate[1] > 4 * rate[0]))
    place = np.full(FEATURES, -1, np.int32)
    place[useful] = np.arange(len(useful))
    kept = []
    for (at, times), y in zip(data, label):
        own = place[at] >= 0
        kept.append((place[at[own]].astype(np.int64), np.minimum(times[own], 5).astype(float), int(y)))
    kept.sort(key=lambda r: (r[2], len(r[0]), r[0].tolist()))
    weights = ftrl.train([r for i, r in enumerate(kept) if i % 5], len(useful), 2, l1=0.3, epochs=5)
    edge = weights[:, 1] - weights[:, 0]
    logits = np.array([[0.0, x @ edge[at] + edge[-1]] for at, x, _ in kept[::5]])
    heat = ftrl.temperature(logits, np.array([y for *_, y in kept[::5]]))
    return Model(chars, {int(f): float(w / heat) for f, w in zip(useful, edge) if w}, float(edge[-1] / heat))


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        weight: dict[str, float] = {}
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                total = model.bias
                for word in text_words(text, model.chars, known):
                    w = weight.get(word)
                    if w is None:
                        if len(weight) > 300_000:
                            weight.clear()
                        w = weight[word] = sum(model.weights.get(f, 0.0) for f in word_features(word))
                    total += w
                out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.float64())], ["doc_id", "score"])
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and probability of being toxic for every whole text; null and empty texts have the base rate."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scored(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    away = held_out(F.col("doc_id"), 3, 1)
    found = score(docs, fit(docs, labels.where(~away)))
    return found.select("doc_id", away.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
