"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into the expressions that some rule could have: its host's
last labels followed by the start of its path. The expressions join the rules
on the first hexadecimal digits of their SHA-256 digest, the full digest
confirms a match, and the most specific rule decides. The work for a page
depends on the shapes of the rules, not on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_corpus_table

PREFIX_DIGITS = 8

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

JUDGED_PAGES_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests
), fits AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host) DESC, length(rule_path) DESC) AS place
    FROM parts LEFT JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fits WHERE place = 1
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*+)", 1)
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides on each page, and its verdict.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict. A
    rule fits its host and all subdomains if the page's path starts with the
    rule's. The longest host wins, then the longest path; of equal rules,
    ``block`` wins over ``allow``. A page without a fitting rule gets
    ``default``. Returns page_id, host, path, rule (host and path, or null)
    and verdict; equal rows of ``pages`` give one row. Rules with a null or
    an empty host or a null path fit nothing.
    """
    rules = rules.filter("host != '' and path is not null")
    labels = F.size(F.split("host", r"\.", -1))
    # Host depths and path lengths that occur in rules: as few as URLs have shapes.
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("length")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    expressions = [
        F.when(
            (labels >= s["labels"]) & (F.length("path") >= s["length"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.expr(f"left(path, {s['length']})")),
        )
        for s in shapes
    ]
    expanded = urls.withColumn("expression", F.explode_outer(F.array_compact(F.array(F.lit(None).cast("string"), *expressions))))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256))
    listed = rules.select(
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
        F.struct(F.length("host"), F.length("path"), F.col("verdict"), F.concat("host", "path").alias("rule")).alias("found"),
    ).groupBy("rule_digest").agg(F.max("found").alias("found"))
    # Rules with one prefix stay together, so a page meets them by prefix alone and the digest decides afterwards.
    prefixed = listed.groupBy(F.substring("rule_digest", 1, PREFIX_DIGITS).alias("prefix")).agg(
        F.collect_list(F.struct("rule_digest", "found")).alias("candidates")
    )
    met = expanded.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(prefixed, "prefix", "left")
    confirmed = F.filter("candidates", lambda rule: rule["rule_digest"] == F.col("digest"))
    matched = met.withColumn("found", F.get(confirmed, F.lit(0))["found"])
    best = matched.groupBy("page_id", "host", "path").agg(F.max("found").alias("best"))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read_corpus_table(spark, tables_dir, "pages", "page_id", "url"), rules)
