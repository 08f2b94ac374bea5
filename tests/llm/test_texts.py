"""Text operators against plain versions of themselves, on rows made up for the tests."""

import random
import struct
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermocast.llm import language_id, length_histogram, packing, sentencepieces, simhash, substring_dedup, wordbpe

ODD = [None, "", " ", "\n\t ", "a", "Ünï  côde ▁ x ", "don't  I'LL\n\n'S", "日本語 テスト 👍", "a<|endoftext|>b", "Σίσυφος ΣΑΣ", "\x1cz  q", " lead"]


def prose(rng, words):
    return " ".join(rng.choice("the of and walk tree river stone house cloud bird".split()) + str(rng.randrange(30)) for _ in range(words))


@pytest.fixture()
def rows():
    rng = random.Random(3)
    passage = prose(rng, 40)
    texts = [prose(rng, rng.randrange(5, 120)) for _ in range(40)]
    texts += [texts[0], texts[0] + " end", f"{prose(rng, 9)} {passage} {prose(rng, 5)}", f"{passage}\n{passage}", "la " * 70, "x la " * 50, "la " * 30, prose(rng, 9000), *ODD]
    return [(i, text, rng.choice(["hot", "hot", "b", None])) for i, text in enumerate(texts)]


def brute_repeats(rows, window=20):
    words = {(i, n): (text or "").encode().split() for n, (i, text, _) in enumerate(rows)}
    first = {}
    for (i, _), w in words.items():
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            first[key] = min(first.get(key, (i, at)), (i, at))
    kept = Counter()
    for (i, _), w in words.items():
        gone = {at + k for at in range(len(w) - window + 1) if first[tuple(w[at : at + window])] != (i, at) for k in range(window)}
        kept[(i, b" ".join(x for at, x in enumerate(w) if at not in gone).decode(), len(w), len(gone))] += 1
    return kept


def test_repeated_passages_match_a_search_of_all_windows(documents, rows):
    rows = [*rows, rows[3], rows[43]]  # repeated rows are not earlier than each other
    found = substring_dedup.remove_repeats(documents(rows)).select("doc_id", "text", "repeats.n_words", "repeats.n_removed")
    assert Counter(map(tuple, found.collect())) == brute_repeats(rows)


@pytest.fixture()
def common_line(spark):
    """Made-up texts that share one line of 12 words and no window of 20."""
    own = "concat_ws(' ', transform(sequence({}, {}), k -> hex(100 * id + k)))".format
    line = "'all rights reserved by the owner of this page and its pictures'"
    return spark.range(60_000).selectExpr("id as doc", "cast(id as int) as text_hash", f"concat_ws(' ', {own(1, 14)}, {line}, {own(15, 28)}) as text")


def test_different_windows_around_a_common_line_are_no_repeats(common_line):
    assert substring_dedup.repeated_spans(common_line).collect() == []


def test_windows_around_a_common_line_are_dealt_out(common_line):
    assert substring_dedup.filed_windows(common_line).groupBy("key").agg(F.sum("windows")).agg(F.max("sum(windows)")).first()[0] <= substring_dedup.MANY_WINDOWS


def test_repeats_are_the_same_where_every_symbol_is_common(documents, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MANY_WINDOWS", 0)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    found = substring_dedup.remove_repeats(documents(rows)).select("doc_id", "text", "repeats.n_words", "repeats.n_removed")
    assert Counter(map(tuple, found.collect())) == brute_repeats(rows)


def test_long_words_of_two_letters_differ(documents):
    # Made-up words for which any sum of letters times powers modulo 2**64 is the same.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    rest = " ".join(map(str, range(19)))
    texts = [(1, f"{word} {rest}", "s"), (2, f"{word.translate({97: 'b', 98: 'a'})} {rest}", "s"), (3, f"{word} {rest}", "s")]
    found = substring_dedup.remove_repeats(documents(texts)).select("doc_id", "repeats.n_removed")
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 0), (3, 20)]


def test_texts_without_repeats_can_keep_their_layout(documents):
    kept = substring_dedup.remove_repeats(documents([(1, "a\n\n b", "s")]), keep_layout=True).first()
    assert kept["text"] == "a\n\n b" and kept["ids"] == "x"


def test_word_table_gives_the_tokenizers_ids(rows):
    path = wordbpe.default_path()
    exact, table = Tokenizer.from_file(path), wordbpe.word_ids(path)
    for _, text, _ in rows:
        assert np.frombuffer(table.encode(text), "<u4").tolist() == exact.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("own_queues", [1000, 1])
@pytest.mark.parametrize("weights", [None, {"hot": 0.1, "b": 0.6, "": 0.3}, {"not there": 0.5}])
def test_packing_places_each_token_once_at_the_mixture(documents, rows, weights, own_queues, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", own_queues)
    monkeypatch.setattr(packing, "SHARED_QUEUES", 2)
    if own_queues == 1:
        rows = [(i, text, source if source == "hot" else f"site{i}") for i, text, source in rows]
    table, length = wordbpe.word_ids(wordbpe.default_path()), 256
    pieces = packing.pack(documents(rows), wordbpe.default_path(), length, weights=weights).orderBy("sequence_id", "offset").collect()
    texts, at = {i: b"" for i, _, _ in rows}, 0
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert len(texts[p["doc_id"]]) == 4 * p["start"]
        texts[p["doc_id"]] += bytes(p["ids"])
    assert texts == {i: table.encode(text) + struct.pack("<I", 1) for i, text, _ in rows}
    for p in pieces:
        assert p["sequence_id"] * length + p["offset"] == at
        at += p["length"]
    assert {(p["doc_id"], p["source"]) for p in pieces} == {(i, source or "") for i, _, source in rows}
    if weights is None and own_queues > 1:
        totals = Counter()
        for p in pieces:
            totals[p["source"]] += p["length"]
        first = Counter()
        for p in pieces:
            if p["sequence_id"] == 3:
                first[p["source"]] += p["length"]
        assert all(abs(first[s] - length * n / at) <= 2 * len(totals) for s, n in totals.items())


def test_sentencepiece_ids_and_text_match_the_library(documents, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepieces.default_path())
    found = {r["doc_id"]: r for r in sentencepieces.encode_and_decode(documents(rows), sentencepieces.default_path()).collect()}
    for i, text, _ in rows:
        ids = model.encode(text or "")
        assert found[i]["token_ids"] == ",".join(map(str, ids)) and found[i]["decoded"] == model.decode(ids)


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 5, 5, 1023, 1024, 3000]
    frame = spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long")
    for r in length_histogram.length_histogram(frame).collect():
        n = r["n_tokens"]
        assert r["tokens_truncated"] == sum(min(x, n) for x in lengths) and r["documents_longer"] == sum(x > n for x in lengths)
        assert r["tokens_total"] == sum(lengths) and r["quantile"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))


def test_length_histogram_answers_limits_that_no_document_has(spark):
    frame = spark.createDataFrame([(5,), (3000,)], "n_tokens long")
    found = {r["n_tokens"]: r for r in length_histogram.length_histogram(frame, [2048, 3000]).collect()}
    assert sorted(found) == [5, 2048, 3000]
    assert (found[2048]["documents"], found[2048]["documents_longer"], found[2048]["tokens_truncated"], found[2048]["quantile"]) == (0, 1, 2053, 0.5)
    assert length_histogram.length_histogram(frame.limit(0), [2048]).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    make = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(30))
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, make(sounds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(frame.where("doc_id < 40"))
    found = language_id.identify(frame, model)
    assert found.where("lang <> language.lang").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r["language"]) for r in language_id.identify(odd, model).collect()} == {("und", 0.0, None)}
    assert language_id.identify(frame, language_id.fit(frame.limit(0))).where("language.lang <> 'und'").count() == 0


def test_each_of_many_languages_is_told_apart_as_by_the_full_formula(spark, monkeypatch):
    monkeypatch.setattr(language_id, "PAIRS_AT_ONCE", 5000)
    rng = random.Random(4)
    letters = {f"l{k}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 6)) for k in range(300)}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    taught = [(make(lang), lang) for lang in letters for _ in range(2)]
    model = language_id.fit(spark.createDataFrame(taught, "text string, lang string"))
    assert model.languages == sorted(letters)
    counts = np.full((len(letters), 1 << language_id.BUCKET_BITS), language_id.SMOOTHING)
    for text, lang in taught:
        buckets, n = language_id.ngram_counts(text)
        counts[model.languages.index(lang), buckets] += n
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    texts = [make(lang) for lang in list(letters)[:40]] + ["", "abc" * 700_000, "ж щ"]
    for text, (lang, score, mean) in zip(texts, model.predict(texts), strict=True):
        buckets, n = language_id.ngram_counts(text)
        if not len(n):
            assert (lang, score, mean) == ("und", 0.0, None)
            continue
        total = log_probs[:, buckets] @ n
        assert total[model.languages.index(lang)] == pytest.approx(total.max(), rel=1e-6)
        assert mean == pytest.approx(total.max() / n.sum(), rel=1e-5) and 0 < score <= 1


def test_near_duplicates_match_all_pairs(documents, rows):
    rows = [*rows, *[(1000 + i, f"{rows[47][1]} tail{i}", "hot") for i in range(30)]]
    prints = [simhash.fingerprint(text) & (2**64 - 1) for _, text, _ in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                parent[max(top(i), top(j))] = min(top(i), top(j))
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found == {row[0]: rows[top(i)][0] for i, row in enumerate(rows)}


def test_empty_tables(documents):
    none = documents([(1, "a", "s")]).where(F.lit(False))
    assert substring_dedup.remove_repeats(none).count() == 0
    assert packing.pack(none, wordbpe.default_path()).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert sentencepieces.encode_and_decode(none, sentencepieces.default_path()).count() == 0
    assert length_histogram.length_histogram(length_histogram.document_lengths(none, wordbpe.default_path())).count() == 0
