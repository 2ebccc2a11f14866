"""Decide which URLs to crawl: fixed rules first, a learned verdict for the rest.

A rule allows or blocks a host with its subdomains below a path prefix; the
longest rule that fits wins. The URLs that rules decide are the labelled ones:
gradient-boosted trees learn from their lexical features (lengths, depth,
digits, entropy, parameters and how often the host's suffix was blocked) and
judge every URL that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

# (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# The trees learn from at most this many labelled URLs, chosen by hash.
TRAINING_ROWS = 20_000
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_depth", "digit_ratio", "entropy",
            "parameters", "dashes", "suffix_block_rate", "suffix_count")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host lower-cased, the path up to ``?`` or ``#``; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null when none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits; 0 for an empty text."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when((c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but ``url``, ``host`` and ``path``, and the host's last two labels."""
    url = F.coalesce("url", F.lit(""))
    return (urls.withColumn("url_length", F.length(url).cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("path_length", F.length("path").cast("double"))
            .withColumn("depth", F.regexp_count("path", F.lit("/[^/]")).cast("double"))
            .withColumn("host_depth", F.regexp_count("host", F.lit(r"\.")).cast("double"))
            .withColumn("digit_ratio", F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)))
            .withColumn("entropy", entropy(url))
            .withColumn("parameters", F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"))
            .withColumn("dashes", F.regexp_count("host", F.lit("-")).cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -2)))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, key: str = "page_id",
               url: str = "url", training_rows: int = TRAINING_ROWS, seed: int = 0) -> DataFrame:
    """One row per row of ``urls``: ``<key>, host, path, rule, verdict, block_score``.

    ``verdict`` is the rule's, or the trees' where no rule fits (``rule`` is
    then null); ``block_score`` is the trees' probability of a block for every
    row. A null URL or one without ``://`` has an empty host and path and is
    judged by the trees. When the rules label no URL, or all alike, there is
    nothing to learn and the common label (allow without any) holds for the
    rest. Other columns are ignored; repeated rows are judged alike.
    """
    host, path = url_parts(F.col(url))
    parts = urls.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    rows = freeze(lexical_features(ruled.select("key", "url", "host", "path", "found.rule", "found.verdict")), "urls")
    blocked = F.when(F.col("verdict") == "block", 1.0).when(F.col("verdict") == "allow", 0.0)

    # Smoothed share of blocked URLs per suffix; suffixes without labels get one half.
    suffixes = rows.groupBy("suffix").agg(
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("verdict") + 2)).alias("suffix_block_rate"),
        F.log1p(F.count("*")).alias("suffix_count"))
    full = rows.join(suffixes, "suffix")
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    labelled = full.where("verdict is not null").withColumn("label", blocked)
    training = freeze(labelled.orderBy(F.xxhash64("url", F.lit(seed)), "url").limit(training_rows)
                      .select("label", *FEATURES), "url-training")
    labels = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    if len(labels) < 2:
        score = F.lit(next(iter(labels), 0.0))
        scored = full.withColumn("block_score", score)
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=seed, cacheNodeIds=False)
        model = trees.fit(vector.transform(training.coalesce(1) if training_rows <= TRAINING_ROWS else training))
        scored = model.transform(vector.transform(full)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("key").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", learned).alias("verdict"), "block_score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict for every page's URL, by rule or by the learned trees."""
    return judge_urls(read_table(spark, data_dir, "pages"))
