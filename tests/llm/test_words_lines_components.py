"""Spelling variants, line removal and whitening against plain versions, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocast.llm import line_dedup, spelling_variants, whitening

VECTORS = "vec_id long, vector array<long>, n string"


@pytest.fixture()
def misspelt():
    rng = random.Random(4)
    words = ["".join(rng.choices(["ka", "to", "é", "mi", "Rü", "n", "st"], k=rng.randrange(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=range(300), k=400)) for _ in range(60)]
    texts += [None, "", "123 ,", "x" * 90, "aaaaaaaaaaaa " * 40, "ÀÉÿ×÷Ā日本AbCdE", "\n".join(words), texts[0]]
    return [(i, text, "s") for i, text in enumerate(texts)]


def brute_counts(rows):
    counts = Counter()
    for i, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 97 == 0 else word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def edits(word, letters):
    for at in range(len(word) + 1):
        yield from (word[:at] + c + word[at:] for c in letters)
        if at < len(word):
            yield from (word[:at] + c + word[at + 1 :] for c in ["", *letters])


@pytest.mark.parametrize("common_words", [32, 2, 10**9])
def test_variants_match_all_possible_edits(documents, misspelt, monkeypatch, common_words):
    monkeypatch.setattr(spelling_variants, "COMMON_WORDS", common_words)
    counts = brute_counts(misspelt)
    letters = {c for word in counts for c in word}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = {w for w in edits(word, letters) if w in counts and w != word}
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    found = spelling_variants.group_variants(spelling_variants.count_words(documents(misspelt))).collect()
    assert len(found) == len(counts) and any(len(w) > 1 for w in near.values())
    for r in found:
        root = r["word"]
        while forms[root]:
            root = forms[root]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (counts[r["word"]], len(near[r["word"]]), forms[r["word"]], counts.get(forms[r["word"]]), root)


def test_counts_do_not_depend_on_how_words_are_taken_together(documents, misspelt, monkeypatch):
    monkeypatch.setattr(spelling_variants, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(spelling_variants, "TOKENS_AT_ONCE", 500)
    assert {r["word"]: r["n"] for r in spelling_variants.count_words(documents(misspelt)).collect()} == brute_counts(misspelt)


def brute_lines(rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    kept = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        own = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        kept[i] = ("\n".join(own), len(lines), len(lines) - len(own))
    return kept


@pytest.mark.parametrize("lines_a_filter", [1 << 20, 8])
def test_lines_of_earlier_documents_go(documents, monkeypatch, lines_a_filter):
    monkeypatch.setattr(line_dedup, "LINES_A_FILTER", lines_a_filter)
    rng = random.Random(2)
    pool = [f"line {rng.random()} of text" for _ in range(60)] + ["Short", "ÄÖÜ äöü ÄÖÜ", "\x1cseparate line", "123456789", "1234567890", " 123456789 "]
    change = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: f" {x}"]
    texts = ["\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.randrange(1, 12))) for _ in range(80)]
    texts += [None, "", "\n\n", texts[0], "All rights reserved\n" * 3 + "own line here", *["ALL RIGHTS RESERVED"] * 50, "word " * 30_000]
    rows = [(900 - i, text, "s") for i, text in enumerate(texts)]
    found = line_dedup.remove_repeated_lines(documents(rows)).select("doc_id", "text", "lines.n_lines", "lines.n_dropped", "ids").collect()
    assert {r[0]: tuple(r[1:4]) for r in found} == brute_lines(rows) and len(found) == len(rows)
    assert {r["ids"] for r in found} == {"x"}


def test_filters_pass_on_few_lines_that_occur_once(spark):
    lines = spark.range(200_000).selectExpr("xxhash64(id) as high", "xxhash64(id, 1) as low", "id as doc", "false as known").toPandas()
    assert len(line_dedup.suspected(lines)) < 0.05 * len(lines)


def test_whitened_components_match_numpy(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.standard_normal((700, 9)) @ rng.standard_normal((9, 9)) * 40).astype(int) + 1_000_000
    x[100:300] = x[0]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=5).collect()
    assert len(found) == 700 * 5
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((700, 5))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((700 * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9 and r["n"] == 700
    assert np.abs(np.abs(got) - np.abs(expected[:, :5])).max() < 1e-8
    assert np.abs(got.T @ got / 700 - np.eye(5)).max() < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 0], [3] * 6, [0] * 6, [10.0**-k for k in range(0, 18, 3)], [1 + k * 1e-15 for k in range(6)]])
def test_eigenvectors_of_any_spectrum(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    symmetric = turn @ np.diag(values) @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = whitening.eigenvectors(symmetric)
    assert np.allclose(found, values, atol=1e-14 * max(1, max(values))) and np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-14)
    assert np.allclose(symmetric @ vectors, vectors * found, atol=1e-14 * max(1, max(values)))


def test_vectors_of_different_lengths_and_without_variance(spark):
    frame = spark.createDataFrame([(1, [4, 0, 1], "x"), (2, [2], "x"), (2, [2], "x")], VECTORS)
    assert [(r["vec_id"], r["component"], round(abs(r["whitened"]), 6)) for r in whitening.whiten(frame).orderBy("vec_id").collect()] == [(1, 1, 1.414214), (2, 1, 0.707107), (2, 1, 0.707107)]
    assert whitening.whiten(frame.where("vec_id = 2")).count() == 0


def test_empty_tables(spark, documents):
    none = documents([(1, "a", "s")]).where(F.lit(False))
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert spelling_variants.group_variants(spelling_variants.count_words(none)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
