"""Host reputation and sampling to target shares."""

import pytest
from pyspark.sql import functions as F

from plushlake.llm import mixing
from plushlake.llm.host_reputation import Rule, host_reputation, judge_pages

RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"))


def judged(spark, urls, outcomes=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame(list(outcomes), "url string, good boolean")
    return {r["page_id"]: r for r in judge_pages(pages, known, RULES).collect()}


def test_url_parts_and_rules(spark):
    urls = ["HTTPS://A.Example.ORG/es/1?x", "http://b.org/a#b://c/d", "http://forg/x", None, "", "a.org/es/", "x://b.com", "http://b.com/de/é?q", "http://É.org:80/"]
    rows = judged(spark, urls)
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("b.org", "/a", "org/"), ("forg", "/x", None), ("", "", None), ("", "", None),
        ("", "", None), ("b.com", "", None), ("b.com", "/de/é", "com/de/"), ("É.org:80", "/", None),
    ]
    assert rows[0]["verdict"] == "block" and rows[1]["verdict"] == "allow"


def outcomes_of(*hosts):
    return [(f"http://{name}.net/{i}", i >= bad) for name, pages, bad in hosts for i in range(pages)]


def test_bad_hosts_are_blocked(spark):
    outcomes = [*outcomes_of(("good", 400, 4), ("bad", 400, 380), ("fine", 300, 9)), (None, True), ("http://good.net/", None)]
    rows = judged(spark, ["http://good.net/", "http://bad.net/", "http://new.net/", "http://good.net/"], outcomes)
    assert rows[0]["verdict"] == rows[3]["verdict"] == "allow" and rows[1]["verdict"] == "block"
    assert rows[1]["good_share"] < 0.1 and rows[0]["good_bound"] > rows[2]["good_bound"]


def test_little_evidence_counts_little(spark):
    hosts = [(f"h{i}", 400, 20 * i) for i in range(1, 8)]
    rows = judged(spark, ["http://few.net/", "http://h1.net/", "http://h7.net/"], outcomes_of(*hosts, ("few", 2, 2)))
    assert 0.5 < rows[0]["good_share"] < rows[1]["good_share"] and rows[1]["good_bound"] > rows[2]["good_bound"]


def test_without_pages_or_outcomes(spark):
    assert judged(spark, []) == {}
    hosts = spark.createDataFrame([("a.b",), (None,)], "host string")
    assert host_reputation(hosts.select("host", F.lit(None).cast("boolean").alias("good")), hosts).count() == 2


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (5 + i % 7), "en" if i % 3 else "de", "big" if i % 10 else "small", i) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")


def test_sample_meets_targets(spark, documents):
    mixed = mixing.mix_documents(documents, F.lit("all"), exponents=(0.0, 0.0, 1.0), share=0.1).cache()
    assert mixed.count() == 4000 and mixed.columns == ["doc_id", "text", "lang", "source", "tokens", "mix_topic", "keep_probability", "sampled"]
    for dimension in ("lang", "source"):
        expected = {r[0]: r[1] for r in mixed.groupBy(dimension).agg(F.sum(F.col("tokens") * F.col("keep_probability"))).collect()}
        low, high = sorted(expected.values())
        assert high / low == pytest.approx(1, abs=0.01)
    kept = mixed.where("sampled").agg(F.sum("tokens")).first()[0] / mixed.agg(F.sum("tokens")).first()[0]
    assert kept == pytest.approx(0.1, abs=0.03)


def kept_share(mixed):
    return mixed.agg(F.sum(F.col("tokens") * F.col("keep_probability")) / F.sum("tokens")).first()[0]


def test_scarce_values_are_kept_whole(spark, documents):
    mixed = mixing.mix_documents(documents, F.lit("all"), exponents=(0.0, 0.0, 1.0), share=0.7).cache()
    # The small source has a tenth of the tokens, and is to be half of the sample.
    assert mixed.where("source = 'small'").agg(F.min("keep_probability")).first()[0] == pytest.approx(1, abs=0.01)
    assert kept_share(mixed) == pytest.approx(0.7, abs=0.01)
    low, high = sorted(r[1] for r in mixed.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("keep_probability"))).collect())
    assert low / (low + high) == pytest.approx(1 / 3 / 0.7, abs=0.02)


def test_a_stray_document_does_not_shrink_the_sample(spark, documents):
    stray = spark.createDataFrame([(9999, "six words of a new language", "xx", "big", 0)], documents.schema)
    before, after = (mixing.mix_documents(d, F.lit("all")) for d in (documents, documents.union(stray)))
    assert kept_share(after) == pytest.approx(kept_share(before), rel=0.01) and kept_share(before) == pytest.approx(0.7, rel=0.01)
    assert after.where("lang = 'xx'").first()["sampled"]


def test_sample_of_odd_rows(spark, documents):
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "x", 1), (1, "", "en", "x", 1), (2, " a" * 100_000, None, "x", 2)], documents.schema)
    assert mixing.sample_documents(odd, mixing.text_topic(F.col("text")), share=1.0, exponents=(1, 1, 1)).count() == 4
    assert mixing.mix_documents(odd, mixing.text_topic(F.col("text"))).where("keep_probability is null").count() == 0
    assert mixing.sample_documents(odd.limit(0), F.lit("x")).columns == documents.columns
