"""URL filtering: host-suffix and path-prefix expressions joined with the rule list on short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexigeo.sources.tables import read_table

#: Action and expression (host, then path) of each rule.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
HASH_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules given as ``(action, host/path)`` pairs as a table ``action, rule``."""
    rows = [F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule")) for action, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", *, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Which rule decides each URL, and the verdict.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path; the longest fitting rule wins, and of equal rules ``block``.  URLs
    without a fitting rule get ``default``.  Each distinct host and path is expanded
    once into every host suffix times every path prefix of a length that some
    rule has; those expressions meet the rules on the first digits of their
    SHA-256 and count only if the whole digest is equal.

    Returns ``id, host, path, rule, verdict``, one row per input row.  A null URL,
    or one without ``://``, has an empty host and path and fits no rule.
    """
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    rules = rules.select("action", "rule").distinct().withColumn("digest", digest(F.col("rule")))
    listed = rules.select("action", "rule", F.col("digest").alias("rule_digest"),
                          F.substring("digest", 1, HASH_PREFIX_DIGITS).alias("key"))
    lengths = [r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect()]

    addresses = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    prefixes = F.transform(prefixes, lambda n: F.substring(F.col("path"), F.lit(1), n))
    asked = (addresses.select("host", "path").where("host <> ''").distinct()
             .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
             .withColumn("digest", digest(F.concat("suffix", "prefix")))
             .withColumn("key", F.substring("digest", 1, HASH_PREFIX_DIGITS)))
    order = F.struct(F.length("rule"), F.col("action") == "block", F.col("rule"))
    ruled = (asked.join(listed, "key").where("digest = rule_digest").groupBy("host", "path")
             .agg(F.max_by(F.struct("rule", "action"), order).alias("best")))
    return addresses.join(ruled, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


def judge_page_urls(spark, data_dir):
    """The deciding rule and verdict for every page URL under the standard rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark))
