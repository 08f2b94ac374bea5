"""Web page and vector operators against plain versions, on rows made up for the tests."""

import base64
import hashlib

import numpy as np
import pytest

from thermocast.llm import learned_partitions, product_search, url_trust, warc
from thermocast.llm.url_trust import Rule

PAGES = "page_id long, url string, html string, host string"


def test_archived_pages_come_back(spark, scratch):
    rows = [(1, "http://A.org/x?q=1", "same", "h"), (2, None, "same", "h"), (3, "b", None, "h"), (4, "http://a.org/x?q=1", "é" * 5000, "h"), (5, "http://c.net\nx", "", "h"), (2, None, "same", "h")]
    pages = spark.createDataFrame(rows, PAGES)
    archive = warc.write_archives(pages, scratch)
    found = warc.lookup(spark, archive, pages).collect()
    assert sorted((r["page_id"], r["url"] or "", r["record_type"], r["refers_to"]) for r in found if r["page_id"] != 2) == [
        (1, "http://A.org/x?q=1", "revisit", 2), (3, "b", "revisit", 5), (4, "http://a.org/x?q=1", "response", None), (5, "http://c.net\nx", "response", None)]
    assert sorted(r["record_type"] for r in found if r["page_id"] == 2) == ["response", "revisit"]
    page = next(r for r in found if r["page_id"] == 4)
    assert bytes(page["payload"]).decode() == "é" * 5000
    assert page["payload_digest"] == base64.b32encode(hashlib.sha1(bytes(page["payload"])).digest()).decode()
    assert {r["page_id"] for r in warc.lookup(spark, archive, pages.where("page_id = 1")).collect()} == {1, 4}
    assert warc.lookup(spark, archive, pages.limit(0)).count() == 0


def test_every_payload_has_one_holder(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(None if i % 17 == 0 else int(rng.integers(0, 60)), f"http://h{i % 5}.org/{i}", f"page {rng.integers(0, 9)}" if i % 3 else "common", "h") for i in range(300)]
    pages = spark.createDataFrame([*rows, (None, "http://alone.org/", "alone", "h")], PAGES)
    found = warc.lookup(spark, warc.write_archives(pages, scratch), pages).collect()
    largest = {html: max(p or -1 for p, _, h, _ in rows if h == html) for _, _, html, _ in rows}
    assert len(found) == 301
    held = {bytes(r["payload"]).decode(): r for r in found if r["record_type"] == "response"}
    assert {html: r["page_id"] for html, r in held.items()} == largest | {"alone": None}
    assert len(held) == sum(r["record_type"] == "response" for r in found)
    holders = {r["payload_digest"]: r["page_id"] for r in held.values()}
    assert all(r["refers_to"] == holders[r["payload_digest"]] for r in found if r["record_type"] == "revisit")


def test_trust_and_distrust_follow_links(spark):
    link = '<a href="{}">x</a>'.format
    rows = [
        (1, "http://bad.net/", "", ""), (2, "http://shill.com/", link("//bad.net/a") * 3, ""), (3, "http://good.org/ok/", link("https://friend.com/"), ""),
        (4, "http://friend.com/", link("/own"), ""), (5, None, None, ""), (6, "nothing", "x", ""), (7, "HTTP://X.Bad.NET?a/b", "", ""), (8, "http://good.org/ok/2#a", "", ""),
    ]
    found = {r["page_id"]: r for r in url_trust.judge_urls(spark.createDataFrame(rows, PAGES), [Rule("block", "net", "/"), Rule("allow", "good.org", "/ok/")]).collect()}
    assert [found[i]["rule"] for i in range(1, 9)] == ["net/", None, "good.org/ok/", None, None, None, None, "good.org/ok/"]
    assert [found[i]["verdict"] for i in range(1, 9)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert (found[7]["host"], found[7]["path"]) == ("x.bad.net", "")
    assert found[4]["trust"] > 0 and found[2]["distrust"] > 0.5


def test_all_hosts_that_link_to_a_blocked_one_are_blocked(spark):
    link = '<a href="{}">x</a>'.format
    rows = [(0, "http://bad.net/", link("/own") * 90 + link("http://plain.com/"), ""), (1, "http://plain.com/", "", ""), (2, "http://mixed.com/", link("http://bad.net/") + link("http://plain.com/"), "")]
    rows += [(i, f"http://shill{i}.com/", link("/own") * 5 + link("http://bad.net/"), "") for i in range(10, 20)]
    found = {r["page_id"]: r["verdict"] for r in url_trust.judge_urls(spark.createDataFrame(rows, PAGES), [Rule("block", "net", "/")]).collect()}
    assert found == {0: "block", 1: "allow", 2: "allow"} | {i: "block" for i in range(10, 20)}


def test_many_trusted_links_do_not_outweigh_links_to_a_blocked_host(spark):
    seeds = spark.range(42).selectExpr("cast(id as string) as host", "if(id > 1, 1.0D, 0.0D) as trust", "if(id = 0, 1.0D, 0.0D) as distrust")
    links = spark.range(1, 42).selectExpr("cast(id as string) as host", "if(id = 1, '0', '1') as target", "1L as links")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.spread(seeds, links).collect()}
    assert found["1"] == pytest.approx((url_trust.DAMPING, url_trust.DAMPING))


def test_distrust_spreads_until_it_has_settled(spark):
    seeds = spark.range(34).selectExpr("cast(id as string) as host", "0.0D as trust", "if(id = 0, 1.0D, 0.0D) as distrust")
    links = spark.range(1, 34).selectExpr("cast(id as string) as host", "cast(id - 1 as string) as target", "1L as links")
    found = {int(r["host"]): r["distrust"] for r in url_trust.spread(seeds, links).collect()}
    assert found == pytest.approx({i: url_trust.DAMPING**i for i in range(34)}, abs=1e-3)


@pytest.fixture()
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16)) * 4
    found = np.round(centres[rng.integers(0, 6, 3000)] + rng.standard_normal((3000, 16)), 3)
    found[100:400] = found[7]  # one very common vector
    found[500] = 0
    found[600:620] *= 9
    return found, spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(found)], "vec_id long, vector array<double>, part string")


def test_largest_products_are_exact(vectors):
    whole, frame = np.floor(64 * vectors[0]), vectors[1].selectExpr("vec_id", "transform(vector, x -> cast(floor(64 * x) as double)) as vector")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in product_search.top_products(frame.where("vec_id % 50 = 0"), frame, 20).collect()}
    for q in range(0, 3000, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert [found[q, n + 1] for n in range(20)] == [(i, scores[i]) for i in order]


def test_largest_products_of_fractions_are_all_there(spark):
    rng = np.random.default_rng(9)
    whole = rng.standard_normal((5000, 24)) * rng.uniform(0.2, 3, (5000, 1))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<double>")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in product_search.top_products(frame.where("vec_id % 20 = 0"), frame, 20).collect()}
    for q in range(0, 5000, 20):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        assert [found[q, n + 1] for n in range(20)] == np.argsort(-scores)[:20].tolist()


def test_revisits_name_the_record_that_holds_their_page():
    names = lambda data: dict(line.split(": ", 1) for line in data.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
    response, revisit = (names(warc.record(n, page, None, b"same", refers_to, "")) for n, page, refers_to in ((1, 9, None), (2, 4, 9)))
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"] != revisit["WARC-Record-ID"]


@pytest.mark.parametrize("slice_rows", [200_000, 50])
def test_nearest_neighbours_are_mostly_found(vectors, monkeypatch, slice_rows):
    monkeypatch.setattr(learned_partitions, "SLICE_ROWS", slice_rows)
    whole, frame = vectors
    found = learned_partitions.nearest_neighbours(frame.where("vec_id % 50 = 0"), frame, 10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((whole - whole[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        own = {r["vec_id"]: r["score"] for r in found if r["query_id"] == q}
        hits += len(set(order) & set(own))
        assert len(own) == 10 and all(score == pytest.approx(distance[i], abs=1e-12) for i, score in own.items())
    assert hits >= 0.9 * 600


@pytest.mark.parametrize("search", [product_search.top_products, learned_partitions.nearest_neighbours])
def test_few_or_no_vectors(spark, search):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [2.0])], "vec_id long, vector array<double>")
    assert sorted((r["query_id"], r["vec_id"]) for r in search(frame, frame, 5).collect()) == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert search(frame.limit(0), frame.limit(0), 5).count() == 0
