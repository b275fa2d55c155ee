"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the start of a path. It fits that host and all its subdomains. A
URL could meet a rule only as one of its host's suffixes together with one of its path's
prefixes, so it is expanded into those expressions, and they join the rules on the first
four bytes of their digest. Full digests then confirm a match, and the longest rule wins.
Work per URL depends on how many different shapes the rules have, not on their number.

Defined results: a URL that is null or has no ``://`` has an empty host and path and
meets no rule; a URL without a rule gets the default verdict; repeated URLs are judged once
and repeated rows stay; an empty table or rule list is fine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.exact_dedup import LOWER, UPPER

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url)))


def _expression(host: Column, path: Column) -> Column:
    """A host never holds a slash and a path starts with one, so this text is unambiguous."""
    return F.concat(host, path)


def apply_rules(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``, given rules (host, path, verdict).

    Returns ``row`` (the input's own columns) beside them. If two rules fit, the one with
    the longer text wins, then the one with the longer host; equal rules that disagree block.
    """
    rules = rules.select(
        _expression(F.col("host"), F.col("path")).alias("rule"),
        F.length("host").alias("host_length"),
        (F.size(F.split("host", r"\.", -1))).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
    ).withColumn("rule_digest", F.sha2("rule", 256))
    # One row per combination of label count and path length; both are bounded by what a URL may hold.
    shapes = [(r.labels, r.path_length) for r in rules.select("labels", "path_length").distinct().collect()]

    judged = urls.select(F.struct(*urls.columns).alias("row")).select(
        "row", url_host(F.col("row.url")).alias("host"), url_path(F.col("row.url")).alias("path")
    )
    places = judged.select("host", "path").distinct().where("host <> ''")
    labels = F.split("host", r"\.", -1)
    fits = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= length),
            _expression(F.substring_index("host", ".", -n), F.substring("path", 1, length)),
        )
        for n, length in shapes
    ]
    expanded = places.select("host", "path", F.explode(F.array_compact(F.array(*fits, F.lit(None).cast("string")))).alias("expression"))
    short = lambda digest: F.substring(digest, 1, 8)
    expanded = expanded.withColumn("digest", F.sha2("expression", 256)).withColumn("prefix", short("digest"))
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"))
    found = (
        expanded.join(rules.withColumn("prefix", short("rule_digest")), "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        "row",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL by the standard rules (page_id, host, path, rule, verdict)."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return apply_rules(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
