"""Allow or block pages by their URL: host and path rules first, then boosted trees on lexical features.

The trees learn from labelled URLs; here those are the URLs that the rules decide.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.operators.sizing import broadcast_if_small

#: verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: labelled URLs that the trees are fitted on, at most
SAMPLE_ROWS = 20_000
FEATURES = ("url_length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_pages", "suffix_blocked")


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z folded) and ``path``; both are empty for a null url or one without ``://``."""
    url = F.coalesce(pages.url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_features(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the lexical ``FEATURES``. ``labelled`` (``host``, ``blocked``) gives each suffix its share of blocked pages."""
    suffix = F.substring_index("host", ".", -1)
    stats = tables.stored(
        pages.select(suffix.alias("of_suffix")).groupBy("of_suffix").agg(F.log1p(F.count("*")).alias("suffix_pages"))
        .join(labelled.select(suffix.alias("of_suffix"), "blocked").groupBy("of_suffix")
              .agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked")), "of_suffix", "left")
        .fillna(0.5, ["suffix_blocked"]), "url-suffixes")
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")

    def share(c: Column) -> Column:
        return F.size(F.filter("letters", lambda x: x == c)) / F.size("letters")

    entropy = F.aggregate(F.array_distinct("letters"), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return (pages.withColumn("letters", letters).withColumn("entropy", entropy).drop("letters")
            .withColumn("url_length", F.length(url)).withColumn("host_length", F.length("host"))
            .withColumn("depth", F.regexp_count("path", F.lit("/[^/]"))).withColumn("labels", F.regexp_count("host", F.lit(r"\.")))
            .withColumn("digits", F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)))
            .withColumn("parameters", F.regexp_count(url, F.lit("[?&][^&=#]+=")))
            .join(broadcast_if_small(stats), suffix == F.col("of_suffix")).drop("of_suffix"))


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``, any other columns).

    URLs that no rule fits get the verdict of the trees, or the only verdict that the rules gave; without
    any labelled URL they are allowed.
    """
    rule, verdict = matching_rule(rules)
    ruled = url_parts(pages.select("page_id", "url")).withColumn("rule", rule).withColumn("decided", verdict)
    labelled = ruled.where(F.col("rule").isNotNull()).withColumn("blocked", F.when(F.col("decided") == "block", 1).otherwise(0))
    featured = with_features(ruled, labelled)
    sample = tables.stored(featured.where(F.col("rule").isNotNull()).orderBy(F.xxhash64("url"), "page_id").limit(SAMPLE_ROWS)
                           .select(*FEATURES, F.when(F.col("decided") == "block", 1.0).otherwise(0.0).alias("blocked")), "url-sample")
    seen = [r.blocked for r in sample.select("blocked").distinct().collect()]
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if len(seen) < 2:
        other = F.lit("block" if seen == [1.0] else "allow")
        judged = featured
    else:
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(assemble.transform(sample))
        judged = trees.transform(assemble.transform(featured))
        other = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", other).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_verdicts(tables.read(spark, folder, "pages"))
