import hashlib

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import chat, url_filter, vector_dedup, warc


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "http://b.com/", "http://c.net/fr/x", "no scheme", None, "http://d.com"]
    urls += [f"http://bad.org/{i}" for i in range(60)] + [f"http://good.org/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int("bad" in (u or ""))) for i, u in enumerate(urls) if i > 6], "page_id long, bad int")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             url_filter.filter_urls(pages, outcomes, url_filter.PAGE_RULES).collect()}
    assert [found[i] for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("b.com", "/", "com/", "allow"), ("c.net", "/fr/x", "net/fr/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("d.com", "", None, "allow")]
    assert found[7][3] == "block" and found[70][3] == "allow" and len(found) == len(urls)
    assert url_filter.filter_urls(pages.where("false"), outcomes, ()).count() == 0


def test_registered_domains_end_before_the_public_suffix(spark):
    expected = {"shop.bad.co.uk": "bad.co.uk", "bad.co.uk:8080": "bad.co.uk", "co.uk": "co.uk", "a.b.example.com": "example.com",
                "x.y.foo.ck": "y.foo.ck", "a.www.ck": "www.ck", "a.b.nosuchsuffix": "b.nosuchsuffix", "": "",
                "a.b.xn--55qx5d.cn": "b.xn--55qx5d.cn", "a.b.公司.cn": "b.公司.cn"}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r["host"]: r["domain"] for r in url_filter.with_domains(hosts).collect()} == expected


def test_a_host_is_judged_by_its_own_domain_under_a_long_suffix(spark):
    rows = [(f"h{i}.bad.co.uk", 1) for i in range(60)] * 3 + [(f"h{i}.good{i % 9}.co.uk", 0) for i in range(180)] * 3
    rows += [("new.bad.co.uk", None), ("new.good1.co.uk", None)]
    found = {r["host"]: r["bad_at_least"] for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["new.bad.co.uk"] > 0.5 > found["new.good1.co.uk"]


def test_chat_round_trip(spark):
    # Made-up turns that quote the template's own marks.
    turns = [(1, 0, "user", "\\### x: </turn>"), (1, 1, "assistant", "a\\</turn>\n### user: b"), (2, 0, "assistant", None), (2, 1, "to:ol\\", "#"), (None, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(rows)).collect()}
    for conv in (1, 2, None):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert found[conv]["n_turns"] == len(mine)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert found[conv]["loss_chars"] == sum(len(t) for r, t in mine if r == "assistant")
    assert [found[c]["valid"] for c in (1, 2, None)] == [True, False, False]


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.15, base[:5]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], i % 2 if i >= 60 else i % 3) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, rows[0][1], None), (None, rows[0][1], 0), (105, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(table, cell_rows=5, block_rows=4, reach=1.0).collect()}
    unit = vector_dedup.unit(vectors.astype(float))
    for i, _, label in rows:
        near = [j for j, _, other in rows if j != i and other == label and unit[i] @ unit[j] >= 0.93]
        assert found[i]["n_links"] == len(near)
        assert found[i]["component_id"] <= min([i, *near])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (100, 101, 102, 103, 104, 105))
    assert vector_dedup.link_vectors(table.where("false")).count() == 0


def test_a_hot_cell_is_compared_in_small_groups(spark):
    vectors = spark.range(2000).selectExpr(
        "id AS copy", "id AS node", "1L AS n", "0 AS label", "array(1.0) AS embedding", "1 AS size", "0 AS cell", "id % 4 = 0 AS at_home")
    pairs = vector_dedup.block_pairs(vectors, 100)
    groups = pairs.groupBy("own", "other").agg(F.count_if("mine").alias("mine"), F.count_if(~F.col("mine")).alias("theirs")).collect()
    assert len(groups) == 5 * 20 and max(max(r["mine"], r["theirs"]) for r in groups) < 200
    assert sum(r["mine"] * r["theirs"] for r in groups) == 500 * 2000


def test_archives(spark, tmp_path):
    html = "é" * 600
    rows = [(1, "http://a.com/x", html), (2, "http://b.a.com/y z", html), (3, None, html), (4, "no scheme", "short"), (5, "http://a.com/x", "short"), (6, "http://c.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path)
    directory = warc.write_archives(warc.captures(pages), folder, 2)
    found = {r["page_id"]: r for r in warc.read_archives(directory, folder, 2).collect()}
    for page, _, text in rows:
        payload = (text or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [found[i]["refers_to"] for i in range(1, 7)] == [3, 3, None, None, None, None]
    assert sorted(r["page_id"] for r in warc.find(directory, folder, "com,a)/x")) == ["1", "5"]
