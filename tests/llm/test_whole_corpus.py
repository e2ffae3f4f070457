"""Queries over a whole folder, against plain Python that restates what they count and find."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadpulse.llm import language, mixing, pii, quality, secrets, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()
    return {d["doc_id"]: d["text"] or "" for d in docs}


def spans_digest(spans):
    """Digest of (kind number, kind, start, end), in order of start and kind."""
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)).encode()).hexdigest()


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal(text: str):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return [(m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m)]


def credentials(text: str):
    tests = [
        ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    return [(m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m)]


@pytest.mark.parametrize("query, find, kinds", [
    (pii.document_pii, personal, ["email", "ip", "card", "phone"]), (secrets.corpus_secrets, credentials, ["assign", "access", "hex"]),
])
def test_base_spans_of_all_documents(spark, folder, texts, query, find, kinds):
    found = {r.doc_id: r for r in query(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = find(text), found[doc_id]
        count = Counter(k for _, _, k, _ in spans)
        assert [row[f"n_{k}"] for k in kinds] == [count[k] for k in kinds]
        assert row.base_sha256 == spans_digest(spans)
        assert {f"{k}:{a}:{b}" for a, _, k, b in spans} <= set(row.spans.split(","))


def test_quality_measures_of_all_documents(spark, folder, texts):
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                   repeated, failed)
        assert not (failed and row.kept)


def test_held_out_documents_and_predictions(spark, folder, texts):
    chosen = lambda doc_id, folds: zlib.crc32(str(doc_id).encode()) % folds
    languages = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in languages.items()} == {i: chosen(i, 4) == 2 for i in texts}
    assert all(0 <= r.score <= 1 for r in languages.values())
    judged = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert {i: r.held_out for i, r in judged.items()} == {i: chosen(i, 3) == 1 for i in texts}
    assert all(r.predicted == (r.score >= 0.7) for r in judged.values())


def test_mix_of_all_documents(spark, folder, texts):
    rows = mixing.mix_documents(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size + 1e-6 for r in rows)


def test_pipeline_keeps_whole_documents(spark, folder, texts):
    kept = corpus_pipeline.run(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near duplicates", "benchmark passages", "secrets", "mix"]
    rows = kept.collect()
    assert 0 < len(rows) == len({r.doc_id for r in rows}) < len(texts)
    assert all(len(r.text) == len(texts[r.doc_id]) and r.copies > 0 for r in rows)  # masks keep their length
