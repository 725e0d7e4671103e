"""Filters web addresses: by rules where one fits, else by gradient-boosted trees.

The trees learn from the addresses that the rules decide. They see lexical features only: lengths, depth,
digits, entropy, parameters, and how often addresses with the same end of the host are known to be blocked.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.llm.joins import if_small, stored
from lapidary.session import ensure_checkpoint_dir

FEATURES = [
    "_length", "_host_length", "_labels", "_depth", "_digits", "_entropy", "_parameters",
    "_suffix_length", "_suffix_urls", "_suffix_blocked", "_domain_urls", "_domain_blocked",
]
#: Known addresses that a share of blocked ones starts with, at the overall share: rare suffixes tell little.
PRIOR = 20


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def _part(url: str, pattern: str) -> F.Column:
    return F.coalesce(F.regexp_extract(url, f"(?s)^.*?://{pattern}", 1), F.lit(""))


def host_of(url: str) -> F.Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.translate(_part(url, "([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> F.Column:
    return _part(url, "[^/?#]*([^?#]*)")


def rule_for(host: str, path: str, rules: list[Rule]) -> F.Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = ((F.col(host) == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@F.pandas_udf(T.DoubleType())
def entropy(texts: pd.Series) -> pd.Series:
    """Bits per character, by how often each character occurs in the text."""
    return texts.map(lambda text: -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()))


def _lexical(df: DataFrame) -> DataFrame:
    """``df`` (with ``_url``, ``_host`` and ``_path``) and its lexical features, but for those counted over all addresses."""
    text, labels = F.coalesce("_url", F.lit("")), F.split("_host", r"\.")
    query = F.regexp_extract(text, r"(?s)^[^?#]*\?([^#]*)", 1)
    return df.withColumns(
        {
            "_length": F.length(text),
            "_host_length": F.length("_host"),
            "_labels": F.size(labels),
            "_depth": F.size(F.filter(F.split("_path", "/"), lambda part: part != "")),
            "_digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
            "_entropy": entropy(text),
            "_parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
            "_suffix": F.substring_index("_host", ".", -1),
            "_suffix_length": F.length(F.substring_index("_host", ".", -1)),
            "_domain": F.substring_index("_host", ".", -2),
        }
    )


def _with_suffix_statistics(df: DataFrame, overall: float) -> DataFrame:
    """Adds, for the last label and the last two labels of the host: addresses that share them, and the share blocked."""
    blocked, known = F.sum(F.when(F.col("_found.verdict") == "block", 1).otherwise(0)), F.count("_found")
    for key in ("_suffix", "_domain"):
        counts = df.groupBy(key).agg(F.log1p(F.count(F.lit(1))).alias(f"{key}_urls"), ((blocked + PRIOR * overall) / (known + PRIOR)).alias(f"{key}_blocked"))
        df = df.join(if_small(stored(counts)), key)
    return df


def filter_urls(df: DataFrame, rules: list[Rule], url: str = "url", sample: int = 200_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); existing columns of these names are replaced.

    The longest fitting rule decides, else the trees do. ``rules`` is a short list. The trees learn from about
    ``sample`` of the addresses that rules decide, chosen by hash, so copies of an address are taken or left together.
    A null address has an empty host and path and is judged like an empty one. Where the rules don't both block and allow
    some of the addresses, there is nothing to learn, and those without a rule are allowed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = [c for c in df.columns if c not in {"host", "path", "rule", "verdict"}]
    rows = df.select(F.struct(*kept).alias("_row"), F.col(url).alias("_url"), host_of(url).alias("_host"), path_of(url).alias("_path"))
    rows = rows.withColumn("_found", rule_for("_host", "_path", rules))
    known = {row["verdict"]: row["count"] for row in rows.groupBy("_found.verdict").count().collect()}
    blocked, allowed = known.get("block", 0), known.get("allow", 0)
    learnt = F.lit("allow")
    if blocked and allowed:
        rows = _with_suffix_statistics(_lexical(rows), blocked / (blocked + allowed))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        share = min(1.0, sample / (blocked + allowed))
        chosen = rows.where("_found is not null").where(F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < share * 1_000_000)
        chosen = stored(vectors.transform(chosen).select("_features", (F.col("_found.verdict") == "block").cast("double").alias("_blocked")))
        booster = GBTClassifier(featuresCol="_features", labelCol="_blocked", maxIter=trees, maxDepth=depth, seed=1)
        model = booster.setPredictionCol("_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(chosen.coalesce(8))
        rows = model.transform(vectors.transform(rows))
        learnt = F.when(F.col("_prediction") == 1, "block").otherwise("allow")
    return rows.select("_row.*", F.col("_host").alias("host"), F.col("_path").alias("path"), "_found.rule", F.coalesce("_found.verdict", learnt).alias("verdict"))


def filter_pages(spark, tables_dir: str) -> DataFrame:
    """Verdict on the address of every web page."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), RULES)
