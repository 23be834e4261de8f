"""Allow and block rules for web addresses, found through an index of rare words.

A rule names a host and the beginning of a path. It fits that host and all its subdomains. A rule becomes a
pattern (regular expression) that is filed under one literal word of the rule: the one that the fewest
addresses contain. An address is cut into the same kind of words, these fetch the rules filed under them, and
only those patterns are run. `*` in a rule stands for any characters.

Rules for odd rows: a null address, or one without `://`, has an empty host and path, which no rule fits. Of
several fitting rules the longest decides, then the one with the longer host. Equal rules that disagree block.
Repeated rows are all judged, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.exact_index import ascii_lower
from loadwise.llm.shared import table

#: (verdict, host, path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: The verdict on an address that no rule fits.
UNLISTED = "allow"
#: Every address has this word; rules without a whole literal word are filed under it.
ANY_WORD = ""

URL_RULES_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
  ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
  SELECT page_id, row_number() OVER () AS line,
    translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages)
SELECT any_value(p.page_id) AS page_id, any_value(p.host) AS host, any_value(p.path) AS path,
  arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
  coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY line
"""


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(host: Column, path_words: Column) -> Column:
    """The labels of a host and the given parts of a path, each marked with where it stands."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    folders = F.transform(F.filter(path_words, lambda x: x != ""), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(F.array(F.lit(ANY_WORD)), labels, folders))


def rule_patterns(rules: DataFrame) -> DataFrame:
    """Each rule with its pattern and its whole literal words.

    The last part of a rule's path is no whole word unless a slash follows, since the address may go on there.
    """
    def quoted(part: Column) -> Column:
        pieces = F.transform(F.split(part, r"\*"), lambda x: F.concat(F.lit(r"\Q"), F.replace(x, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
        return F.array_join(pieces, ".*")

    parts = F.split("path", "/")
    whole = F.slice(parts, 1, F.size(parts) - 1)
    words = F.filter(words_of(F.col("host"), whole), lambda x: ~x.contains("*"))
    return rules.select(
        "verdict", "host", F.concat("host", "path").alias("rule"), words.alias("words"),
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), quoted(F.col("host")), quoted(F.col("path"))).alias("pattern"),
    )


def index_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """The rules (verdict, host, path), each filed under the one of its words that is rarest in `words`."""
    filed = rule_patterns(rules).withColumn("word", F.explode("words")).drop("words")
    counts = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    seen = F.coalesce("seen", F.lit(0))
    return filed.join(counts, "word", "left").groupBy("verdict", "host", "rule", "pattern").agg(
        F.min_by("word", F.struct(seen, -F.length("word"), "word")).alias("word")
    )


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the rules on every page (page_id, url)."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words = parts.select("host", "path", F.explode(words_of(F.col("host"), F.split("path", "/"))).alias("word"))
    index = index_rules(rules, words.select("word")).withColumnRenamed("host", "rule_host")
    fitting = words.join(index, "word").where(F.expr("concat(host, path) rlike pattern"))
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(order).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the standing rules."""
    return judge(table(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
