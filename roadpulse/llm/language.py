"""Language identification: logistic regression on TF-IDF weights of character 1- to 3-grams.

Document frequencies are counted over all training texts. The classifier is fitted to a bounded sample of
labelled texts and then calibrated, so that a score of 0.9 is right nine times in ten. As the model is
linear, a text is scored by summing one table row for each of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import ftrl
from roadpulse.llm.common import land, row_key, small_if_proven, table, without_rows

FEATURES = 2**14
SCALE = 10.0
SAMPLE = 1500
"""Labelled texts to learn from, per language."""

CHUNK = 250_000
"""Characters of text looked at together: a task holds some hundred bytes for each. Results don't depend on it."""

UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray
    """IDF times weight of each feature, for each language."""
    bias: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _grams(texts: list[str | None], a: int, b: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams of texts a to b, one array for each n, and where each text begins (0 marks no n-gram)."""
    # The last n-gram of a text reaches over the gap after it, so the next text's first letter is needed too.
    joined = "".join(f"{t or ''}\x00" for t in texts[a:b]) + "".join(f"{t or ''}\x00"[0] for t in texts[b : b + 1])
    code = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    *begins, size = np.cumsum([0] + [len(t or "") + 1 for t in texts[a:b]])
    out, h = [], np.zeros(len(code) + 1, np.uint64)
    h = code.astype(np.uint64)
    for n in range(1, 4):
        if n > 1:
            # An n-gram may begin or end with a gap between words, which counts as one letter.
            h = h * np.uint64(1_000_003) + np.r_[code[n - 1 :], np.zeros(n - 1, np.uint32)][: len(code)]
        mixed = (h + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)
        out.append(np.where(code > 0, mixed % np.uint64(FEATURES - 1) + np.uint64(1), 0).astype(np.int64))
    return [g[:size] for g in out], np.array(begins, np.int64)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    i, size = 0, 0
    for j, t in enumerate(texts):
        size += len(t or "")
        if size >= CHUNK:
            yield i, j + 1
            i, size = j + 1, 0
    if i < len(texts):
        yield i, len(texts)


def _per_text(texts: list[str | None]) -> Iterator[np.ndarray]:
    for a, b in _chunks(texts):
        grams, begins = _grams(texts, a, b)
        ends = np.r_[begins[1:], len(grams[0])]
        for i, j in zip(begins, ends):
            own = np.concatenate([g[i:j] for g in grams])
            yield own[own > 0]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    texts = 0
    for batch in batches:
        for own in _per_text(batch.column(0).to_pylist()):
            seen = np.zeros(FEATURES, bool)
            seen[own] = True
            total += seen
            texts += 1
    total[0] = texts  # feature 0 is never used
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["feature", "df"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, share = [], []
        for own in _per_text(batch.column("text").to_pylist()):
            count = np.bincount(own, minlength=FEATURES)
            at.append(np.flatnonzero(count).astype(np.int32))
            share.append((count[at[-1]] / max(1, len(own))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(at, pa.list_(pa.int32())), pa.array(share, pa.list_(pa.float32()))],
            ["lang", "features", "shares"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from `text` and `lang` of the given rows; at most about `sample` different texts a language are fitted.

    Rows without lang are left out. Without any labelled text the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    df = np.zeros(FEATURES)
    for r in rows.select("text").mapInArrow(_frequencies, "feature int, df long").groupBy("feature").agg(
            F.sum("df").alias("df")).collect():  # at most FEATURES rows
        df[r.feature] = r.df
    idf = np.log((1 + df[0]) / (1 + df)) * SCALE
    sizes = land(rows.groupBy(F.col("lang").alias("of")).count(), "language")
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000.0) * sample / F.col("count")
    picked = rows.join(small_if_proven(sizes), F.col("lang") == F.col("of")).where(chance).select("text", "lang").distinct()
    found = picked.mapInArrow(_counts, "lang string, features array<int>, shares array<float>").toArrow()
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return Model([], np.zeros((FEATURES, 0)), np.zeros(0))
    data = [
        (np.asarray(a.values, np.int64), np.asarray(s.values, np.float64) * idf[np.asarray(a.values)], languages.index(l))
        for a, s, l in zip(found["features"], found["shares"], names) if len(a.values)
    ]
    data.sort(key=lambda r: (r[2], len(r[0]), r[1].sum()))  # the same order in every run
    held = data[::5] if len(data) >= 50 else []
    weights = ftrl.train([r for i, r in enumerate(data) if i % 5 or not held], FEATURES, len(languages), l1=0.05)
    logits = np.array([x @ weights[at] + weights[-1] for at, x, _ in held]).reshape(-1, len(languages))
    heat = ftrl.temperature(logits, np.array([r[2] for r in held], int))
    return Model(languages, (idf[:, None] * weights[:-1] / heat).astype(np.float32), weights[-1] / heat)


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            langs, scores = [], []
            for a, b in _chunks(texts):
                grams, begins = _grams(texts, a, b)
                total, count = np.zeros((b - a, len(model.languages))), np.zeros(b - a)
                for g in grams:
                    count += np.add.reduceat(g > 0, begins, dtype=np.int64)
                    # Row 0 of the table belongs to gaps and must not count.
                    for c in range(len(model.languages)):
                        total[:, c] += np.add.reduceat(columns[c][g], begins, dtype=np.float64)
                if model.languages:
                    p = ftrl.softmax(total / np.maximum(count, 1)[:, None] + model.bias)
                    best = p.argmax(1)
                for i in range(b - a):
                    known = count[i] > 0 and model.languages
                    langs.append(model.languages[best[i]] if known else UNKNOWN)
                    scores.append(float(p[i, best[i]]) if known else 0.0)
            kept = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*names, "lang_pred", "score"])

    quiet = model.table.copy()
    quiet[0] = 0
    columns = [np.ascontiguousarray(quiet[:, c]) for c in range(quiet.shape[1])]
    return run


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, key (of the row), lang_pred and score of every text; `und` and 0 if it has no letters."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(_predict(model), "doc_id long, key long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id. A null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the corpus, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    away = held_out(F.col("doc_id"), 4, 2)
    return identify(docs, fit(docs.where(~away))).select("doc_id", away.alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with at least `min_score`; all columns stay as they are.

    The model learns from the documents' own `lang` values. If there are none, only texts without
    letters are rejected.
    """
    model = fit(docs)
    bad = (F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score)
    if not model.languages:
        return docs.where(F.coalesce("text", F.lit("")).rlike(r"\p{L}"))
    return without_rows(docs, land(identify(docs, model).where(bad).select(F.col("key").alias("row")).distinct(), "language"))
