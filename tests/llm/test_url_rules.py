"""Address rules against plain string comparison; all addresses are made up."""

import duckdb
import pytest
from loadwise.llm import url_rules

RULES = "verdict string, host string, path string"
URLS = [
    "https://www.example.com/en/1", "http://example.com/en/1?x=/es/", "http://EXAMPLE.com/en", "http://badexample.com/en/x", "http://a.net/es/",
    "http://a.net/fr/#top", "http://net/fr/q", "http://a.net", "http://a.net?/es/", "x://y://a.net/es/", "no scheme", "", None, "://", "http://a.net/ES/",
    "http://a.b.example.com/en/\nnew", "http://a.net:80/es/", "http://É.com/" + "x" * 100_000, "http://a.net/es/",
]


def fits(url, rule):
    """The rule's length if it fits, by the definition."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(x) for x in "/?#" if x in rest], default=len(rest))
    host, path = "".join(x.lower() if x.isascii() else x for x in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    return (host == rule[1] or host.endswith("." + rule[1])) and path.startswith(rule[2])


def expected(url, rules):
    best = max((r for r in rules if fits(url, r)), key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
    return best[0], best[1] and best[1] + best[2]


def pages_of(spark, urls):
    return spark.createDataFrame([(i, u, "<p>", "extra") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")


@pytest.mark.parametrize("rules", [url_rules.RULES, [("block", "net", ""), ("allow", "a.net", "/e"), ("block", "b.example.com", "/en/\n"), ("block", "com", "/xx")]])
def test_the_longest_fitting_rule_decides(spark, rules):
    got = url_rules.judge(pages_of(spark, URLS), spark.createDataFrame(rules, RULES)).collect()
    assert {r.page_id: (r.verdict, r.rule) for r in got} == {i: expected(u, rules) for i, u in enumerate(URLS)}
    assert len(got) == len(URLS)


def test_rules_may_hold_wildcards_and_special_characters(spark):
    rules = spark.createDataFrame([("block", "*.org", "/a*z"), ("block", "x.org", r"/\E(.+"), ("allow", "*", "/quiet/")], RULES)
    urls = ["http://q.org/abcz", "http://q.org/abc", r"http://x.org/\E(.+", "http://x.org/aa", "http://any/quiet/"]
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages_of(spark, urls), rules).collect()}
    assert got == {0: ("*.org/a*z", "block"), 1: (None, "allow"), 2: (r"x.org/\E(.+", "block"), 3: (None, "allow"), 4: ("*/quiet/", "allow")}


def test_a_rule_is_filed_under_its_rarest_word(spark):
    words = spark.createDataFrame([(".com",)] * 5 + [(".shop",)] * 2 + [("/en",)] * 3 + [("",)] * 9, "word string")
    index = url_rules.index_rules(spark.createDataFrame([("block", "shop.com", "/en/x"), ("block", "*", "/x")], RULES), words)
    assert {r.rule: r.word for r in index.collect()} == {"shop.com/en/x": ".shop", "*/x": ""}


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame(url_rules.RULES, RULES)
    assert url_rules.judge(pages_of(spark, URLS).limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages_of(spark, URLS), rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judged_pages_equal_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    want = con.execute(url_rules.URL_RULES_SQL).fetchall()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in url_rules.judged_pages(spark, folder).collect())
