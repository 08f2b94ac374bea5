"""The corpus pipeline and the ready-to-run jobs, on a small folder of tables made up for the tests."""

import hashlib
import random
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from thermocast.llm import queries, sentencepieces, wordbpe

SOUNDS = {"aa": ["ka", "to", "mi", "ru", "sel", "on"], "bb": ["sch", "ung", "ei", "pf", "werk", "auf"]}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    """Texts in two made-up languages: 1000 copies 0, 1001 nearly copies 1, 1002 and 1003 share a passage."""
    rng = random.Random(8)
    words = lambda lang, n: " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(n))
    texts = {i: (words(lang, 150), lang) for i, lang in enumerate(["aa", "bb"] * 30)}
    passage = words("aa", 60)
    texts |= {1000: texts[0], 1001: (texts[1][0] + " werk", "bb"), 1002: (f"{words('aa', 80)} {passage}", "aa"), 1003: (f"{passage} {words('aa', 80)}", None)}
    return texts | {1004: ("123 456", None), 1005: (None, None), 1006: ("", "aa"), 1007: ("Σίσυφος κυλά την πέτρα " * 20, None)}


@pytest.fixture(params=[True, False], ids=["labelled", "unlabelled"])
def folder(spark, scratch, request):
    rows = [(i, text, lang if request.param else None, "s", len(text or "")) for i, (text, lang) in corpus().items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch, request.param


def test_each_stage_keeps_what_it_should(spark, folder):
    path, labelled = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    every = set(corpus())
    assert set(kept["language"]) == (every - {1004, 1005, 1006, 1007} if labelled else every)
    if labelled:
        assert kept["language"][1003]["lang"] == "aa"
    assert set(kept["near_copies"]) == set(kept["language"]) - ({1000, 1001} if labelled else {1000, 1001, 1006})
    texts = {i: r["text"] for i, r in kept["repeated_passages"].items()}
    assert len(texts[1002].split()) == 140 and len(texts[1003].split()) == 80 and texts[5] == corpus()[5][0]
    assert set(kept["packing"]) == set(texts)


def test_jobs_return_digests_of_real_results(spark, folder):
    path, _ = folder
    texts = {i: text or "" for i, (text, _) in corpus().items()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    tokenizer, pieces = Tokenizer.from_file(wordbpe.default_path()), sentencepiece.SentencePieceProcessor(model_file=sentencepieces.default_path())
    ids = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}
    for r in queries.packed_sequences(spark, path).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)) and r["doc_tokens"] == len(ids[r["doc_id"]])
    for r in queries.sentencepiece_round_trip(spark, path).collect():
        own = pieces.encode(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(own), sha(",".join(map(str, own))), sha(pieces.decode(own)))
    passages = {r["doc_id"]: r for r in queries.without_repeated_passages(spark, path).collect()}
    assert (passages[1003]["n_words"], passages[1003]["n_removed"]) == (140, 60) and passages[5]["kept_sha256"] == sha(texts[5])
    lines = {r["doc_id"]: tuple(r)[1:] for r in queries.without_repeated_lines(spark, path).collect()}
    assert lines == {i: (1, int(i == 1000), sha("" if i == 1000 else text)) for i, text in texts.items()}
    copies = {r["doc_id"]: r["component_id"] for r in queries.near_duplicate_documents(spark, path).collect()}
    assert (copies[1000], copies[1001], copies[1006], copies[7]) == (0, 1, 1005, 7)
