"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The URLs that a rule decides are the labelled ones. Trees learn from their
lexical features (length, depth, digits, entropy, parameters, labels of the
host, and how often labelled URLs with the same top-level suffix are blocked)
and judge the URLs that no rule covers. The suffix statistics count every
labelled URL; the trees are fitted on a sample with equally many of each kind,
weighted back to their true shares.

A missing URL, or one without ``://``, has an empty host and path; no rule fits
it and the trees judge it. A page without an id is judged but not learned from. If rules of only one kind, or none, matched, there is nothing
to learn and the remaining URLs get that kind, or ``allow``.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.sampling import sample_rows
from tapekit.sources.dataset import read_table

# A rule is a host, with all its subdomains, and the beginning of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Labelled URLs that the trees are fitted on.
SAMPLE_ROWS = 20_000
TREES = 10
DEPTH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ("length", "host_length", "path_length", "depth", "labels", "hyphens", "digit_share", "entropy",
            "parameters", "blocked_share")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host and path, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that depend on the URL alone to ``url``, ``host`` and ``path``."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))

    def share(c: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size

    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": _count(F.col("path"), "/"), "labels": _count(F.col("host"), r"\."),
        "hyphens": _count(F.col("host"), "-"), "digit_share": _count(url, "[0-9]") / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": _count(url, "="), "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = SAMPLE_ROWS) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score``; the score is null where a rule decided."""
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", "url", F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER).alias("host"),
                         F.regexp_extract(url, _PARTS, 2).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    kinds = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    decided = parts.withColumn("verdict", kinds[F.col("rule")] if rules else F.lit(None).cast("string"))
    labelled = decided.where("rule IS NOT NULL AND page_id IS NOT NULL")
    suffixes = materialize(spark, labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.count_if(F.col("verdict") == "block").alias("blocked"), F.count(F.lit(1)).alias("urls")), "url-suffixes")
    blocked, urls = suffixes.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("urls"), F.lit(0))).first()
    names = ["page_id", "host", "path", "rule"]
    if blocked in (0, urls):
        only = "block" if blocked else "allow"
        return decided.select(*names, F.coalesce("verdict", F.lit(only)).alias("verdict"),
                              F.lit(None).cast("double").alias("block_score"))
    usual = blocked / urls
    # A suffix without labels gets the usual share.
    shares, _ = broadcast_if_small(suffixes.select(
        "suffix", ((F.col("blocked") + usual) / (F.col("urls") + 1)).alias("blocked_share")))
    known = materialize(spark, with_lexical_features(sample_rows(labelled, "page_id", sample, "verdict")).withColumn(
        "label", (F.col("verdict") == "block").cast("double")), "labelled-urls")
    sampled = known.agg(F.avg("label")).first()[0]
    weight = F.when(F.col("label") == 1, usual / sampled).otherwise((1 - usual) / (1 - sampled))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def assembled(urls: DataFrame) -> DataFrame:
        return vectors.transform(urls.join(shares, "suffix", "left").fillna(usual, ["blocked_share"]))

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, labelCol="label", weightCol="weight").fit(
        assembled(known).select("features", "label", weight.alias("weight")))
    open_urls = assembled(with_lexical_features(decided.where("rule IS NULL")))
    score = vector_to_array("probability")[1]
    judged = trees.transform(open_urls).select(
        *names, F.when(score > 0.5, "block").otherwise("allow").alias("verdict"), score.alias("block_score"))
    return judged.union(decided.where("rule IS NOT NULL").select(*names, "verdict", F.lit(None).cast("double")))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), RULES)
