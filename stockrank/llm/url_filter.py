"""URL filtering: rules for hosts and paths, and boosted trees where no rule fits."""
from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrank.llm.storage import stored

#: (host and path prefix, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "parameters", "entropy", "suffix_share", "suffix_count")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule for columns ``host`` and ``path``, and its verdict; both null where none fits.

    A rule holds for its host and all subdomains, and for paths that begin with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, what in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit("." + name))) & F.startswith(F.col("path"), F.lit("/" + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def suffix() -> Column:
    """The last label of ``host``."""
    return F.substring_index("host", ".", -1)


def lexical(urls: DataFrame) -> DataFrame:
    """Add what the spelling of ``url``, ``host`` and ``path`` shows, as numbers."""
    url = F.coalesce("url", F.lit(""))
    long = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / long
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / long,
            "hyphens": F.regexp_count(url, F.lit("[-_]")).cast("double"),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "entropy": F.aggregate(
                F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c))
            ),
            "suffix": suffix(),
        }
    )


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, train_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """Allow or block every ``url`` of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.
    Where a rule fits, it decides. Its verdicts also label the URLs from which
    gradient-boosted trees learn to judge the others by their spelling and by
    the blocked share and count of their host's last label among all labelled
    URLs. The trees learn from at most ``train_rows`` labelled URLs, drawn by a hash of the URL.
    Null URLs and those without ``://`` have an empty host and path and go to
    the trees like any other. Without labelled URLs all are allowed; with one
    label only, all others get it too.
    """
    rule, verdict = matching_rule(rules)
    urls = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumns({"rule": rule, "ruled": verdict})
    sample = urls.where("ruled is not null").orderBy(F.xxhash64("url"), "url").limit(train_rows)
    sample = stored(lexical(sample).withColumn("label", (F.col("ruled") == "block").cast("double")), "labelled-urls")
    labels = sorted(r.label for r in sample.select("label").distinct().collect())
    if len(labels) < 2:
        other = F.lit("block" if labels == [1.0] else "allow")
        return urls.select("page_id", "url", "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))
    blocked = F.count_if(F.col("ruled") == "block")
    suffixes = urls.where("ruled is not null").groupBy(suffix().alias("suffix")).agg(
        ((blocked + 1) / (F.count("ruled") + 2)).alias("suffix_share"), F.log1p(F.count("ruled")).alias("suffix_count")
    )
    suffixes = stored(suffixes, "url-suffixes")

    def vectors(df: DataFrame) -> DataFrame:
        df = df.join(suffixes, "suffix", "left").fillna({"suffix_share": 0.5, "suffix_count": 0.0})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)

    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(vectors(sample).select("features", "label"))
    judged = model.transform(vectors(lexical(urls)))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "url", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
