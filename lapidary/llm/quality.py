"""Quality rules for texts: plain word rules, then multivariate outliers per language and source.

Everything is built from DataFrame functions. Each text gives a few statistics; those of a
language and source are summarised by a minimum-covariance-determinant estimate: the mean and
covariance of the most central part of its texts, found by repeated concentration steps. A text
far from that centre, in Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapidary.session import ensure_checkpoint_dir

#: White space that separates words, as a character class body.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Transformed statistics, each with the least standard deviation it is given. Most texts of a source
#: have no symbols or repeated lines at all, so their measured spread can be zero.
STATISTICS = {"word_length": 0.5, "symbol_rate": 0.05, "mark_rate": 0.1, "repeat_share": 0.1, "line_share": 0.1}

#: Share of a group's texts that the estimate rests on, and what widens their covariance to that of
#: all texts if these are normal: share / P(chi2(7) <= q), where P(chi2(5) <= q) = share.
CENTRAL_SHARE, WIDENING = 0.75, 1.41

#: Texts that a language and source needs for an estimate of its own.
LEAST_GROUP = 100


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text``, with the counts of each whole text; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_marks`` (characters that are no letter, digit or white
    space), ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to an earlier one) and
    ``n_repeat_words`` (words in a three-word window that the text holds twice or more, told apart by
    64-bit hashes).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # each step is a column of its own, so that lambdas read it instead of computing it anew
    steps = df.withColumns({
        "_words": F.filter(F.split(body, f"[{SPACE}]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_marks": F.length(F.regexp_replace(body, r"[\p{L}\p{N}\s]+", "")).cast("long"),
    }).drop(text)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")),
    )
    steps = steps.withColumn("_windows", F.when(F.size("_words") >= 3, F.sort_array(windows)))
    repeated = F.filter(
        "_windows",
        lambda x, k: (F.get("_windows", k + 1)["hash"] == x["hash"]) | ((k > 0) & (F.get("_windows", F.greatest(k - 1, F.lit(0)))["hash"] == x["hash"])),
    )
    return steps.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows")


def fails_word_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics of a text."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.log1p(F.col("n_symbols") / words),
        "mark_rate": F.log1p(F.col("n_marks") / words),
        "repeat_share": F.col("n_repeat_words") / words,
        "line_share": F.col("n_dup_lines") / lines,
    }


def _joined(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Rows with the columns of their group; null keys match each other."""
    renamed = groups.withColumnsRenamed({c: f"_of_{c}" for c in on})
    match = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in on]
    return rows.join(renamed, match, "left").drop(*(f"_of_{c}" for c in on))


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group the mean ``m_i`` and the Cholesky factor ``l_i_j`` of the floored covariance."""
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = rows.groupBy("group_lang", "group_source").agg(
        *(F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") * WIDENING
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        floor = STATISTICS[names[i]] ** 2
        # rounding can't bring a floored diagonal below its floor
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.drop(*(f"c_{i}_{j}" for i, j in pairs))


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Rows with ``distance``: the Mahalanobis distance from the centre of their group."""
    out = _joined(rows, estimate, ["group_lang", "group_source"])
    names = list(STATISTICS)
    for i, c in enumerate(names):
        rest = F.col(c) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"_z_{j}")
        out = out.withColumn(f"_z_{i}", rest / F.col(f"l_{i}_{i}"))
    squares = sum((F.col(f"_z_{i}") * F.col(f"_z_{i}") for i in range(1, len(names))), F.col("_z_0") * F.col("_z_0"))
    return out.withColumn("distance", F.sqrt(squares)).select(*rows.columns, "distance")


def outlier_distances(stats: DataFrame, lang: str = "lang", source: str = "source", steps: int = 3) -> DataFrame:
    """``stats`` with ``distance`` from the robust centre of the text's language and source.

    Sources with fewer than ``LEAST_GROUP`` texts of a language are estimated together, and languages
    with fewer such texts too. Null languages and sources are values like any other.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    sizes = stats.groupBy(lang, source).agg(F.count(F.lit(1)).alias("_n"))
    own = _joined(stats, sizes, [lang, source]).withColumn("group_source", F.when(F.col("_n") >= LEAST_GROUP, F.struct(source))).drop("_n")
    sizes = own.groupBy(lang, "group_source").agg(F.count(F.lit(1)).alias("_n"))
    rows = _joined(own, sizes, [lang, "group_source"]).withColumn("group_lang", F.when(F.col("_n") >= LEAST_GROUP, F.struct(lang))).drop("_n")
    rows = rows.withColumns(_vector()).checkpoint()
    # start from the texts nearest to the medians, each statistic by its own spread
    group = ["group_lang", "group_source"]
    medians = rows.groupBy(group).agg(*(F.percentile_approx(c, 0.5).alias(f"_m_{c}") for c in STATISTICS))
    away = sum((F.abs(F.col(c) - F.col(f"_m_{c}")) / floor for c, floor in STATISTICS.items()), F.lit(0.0))
    near = _joined(rows, medians, group).withColumn("distance", away)
    for _ in range(steps):
        limits = near.groupBy(group).agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("_limit"))
        estimate = _estimate(_joined(near, limits, group).where("distance <= _limit")).checkpoint()
        near = _with_distance(rows, estimate)
    return near.drop(*group, *STATISTICS)


def assess(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", limit: float = 6.0) -> DataFrame:
    """``df`` without ``text``, with its counts, ``base_failed``, ``distance`` and ``kept``.

    A text is kept if it passes the word rules and lies within ``limit`` robust standard deviations of
    the centre of its language and source. Empty and null texts fail. Repeated rows are judged alike.
    """
    counts = outlier_distances(text_statistics(df, text), lang, source)
    return counts.withColumn("base_failed", fails_word_rules()).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def rate_documents(spark, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return assess(docs).select(columns)
