"""URL filters: host rules first, then gradient-boosted trees on the url's form.

Everything is DataFrame functions and Spark ML, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch.llm.components import cut_lineage

TRAINING_URLS = 20_000
TREES, DEPTH = 20, 4
# Labelled urls that a suffix counts as having besides its own, at the common share.
SUFFIX_PRIOR = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.length(rest) + 4, F.length(url)), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (like ``example.com/en/``) that covers the url, else null.

    A rule covers its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found = F.when(fits & path.startswith(slash + start), rule).otherwise(found)
    return found


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Figures about the form of a url; null counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    of = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))).cast("double")
    repeats = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total + F.when(F.length(c) == 0, 0.0)
                          .otherwise(of(c) * F.log2(F.greatest(of(c), F.lit(1.0)))))
    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_depth": _count(host, r"\."),
        "path_depth": _count(path, "/"),
        "digit_ratio": _count(url, "[0-9]") / size,
        "hyphens": _count(host, "-"),
        "entropy": F.log2(size) - repeats / size,
        "parameters": _count(F.regexp_extract(url, r"\?([^#]*)", 1), "=|&(?=[^=&]*(?:&|$))"),
    }


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``chance``
    (columns of these names are replaced).

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits a url
    decides. Urls that a rule decides are the labelled ones: trees learn from
    at most ``training_urls`` different ones, chosen by hash, what blocked urls
    look like, and judge the rest; ``chance`` is theirs that the url is to be
    blocked. Null and malformed urls have no rule and are judged by the trees
    like empty ones. Without labelled urls of both kinds all others are allowed.
    """
    spark = pages.sparkSession
    made = ["host", "path", "rule", "verdict", "chance"]
    rows = pages.select(F.struct(*pages.columns).alias("row"), F.col(url).alias("url"))
    rows = rows.withColumns(dict(zip(["host", "path"], split_url(F.col("url")))))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    figures = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    rows = rows.withColumns({"ruled": ruled, "suffix": F.substring_index("host", ".", -1), **figures})

    labelled = cut_lineage(
        rows.where("ruled is not null").groupBy("url", "suffix", "ruled", *figures).agg(F.lit(1))
        .orderBy(F.xxhash64("url"), "url").limit(training_urls)
        .withColumn("label", (F.col("ruled") == "block").cast("double")).coalesce(1))
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        judged = rows.withColumn("chance", F.lit(0.0))
    else:
        # At most a row for each labelled url, so small enough for every task.
        suffixes = spark.createDataFrame(labelled.groupBy("suffix").agg(
            ((F.sum("label") + SUFFIX_PRIOR * share) / (F.count("*") + SUFFIX_PRIOR)).alias("blocked"))
            .collect(), "suffix string, blocked double")
        with_suffix = lambda df: df.join(F.broadcast(suffixes), "suffix", "left").fillna(share, ["blocked"])
        vector = VectorAssembler(inputCols=[*figures, "blocked"], outputCol="form")
        model = GBTClassifier(featuresCol="form", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
            vector.transform(with_suffix(labelled)))
        judged = model.transform(vector.transform(with_suffix(rows))).withColumn(
            "chance", vector_to_array("probability")[1])
    verdict = F.coalesce("ruled", F.when(F.col("chance") >= 0.5, "block").otherwise("allow"))
    return judged.select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in made],
                         "host", "path", "rule", verdict.alias("verdict"), "chance")
