"""Table-driven scoring: risk profile, lifetime value, keyword classes, limit bins and feature pivots.

Coefficients, bands and keywords come from ``model_factors``, a small model table.
Band lookups use :func:`band_lookup` (a checked broadcast); keyword classes are
built as column expressions from the bounded keyword list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions.keys import content_key, hash_key
from lapidary.operators.relational import band_lookup
from lapidary.plans.policy import POLICY_SOURCE, bound_versions, effective_items
from lapidary.sources.tables import read_table

#: Most keywords a classification dictionary may hold (it becomes column expressions).
MAX_KEYWORDS = 10_000


def exact(col: Column) -> Column:
    """A double coefficient as the decimal it was written as (shortest text form)."""
    return col.cast("string").cast("decimal(20,8)")


def factors_of(factors: DataFrame, model: str, factor: str) -> DataFrame:
    return factors.filter((F.col("model_name") == model) & (F.col("factor_name") == factor))


def _level_lookup(df: DataFrame, factors: DataFrame, model: str, factor: str, col: str, out: str) -> DataFrame:
    lv = factors_of(factors, model, factor).groupBy("level_value").agg(F.min("coefficient").alias(out))
    return df.join(lv.withColumnRenamed("level_value", col), col, "left")


def _band(df: DataFrame, factors: DataFrame, model: str, factor: str, value: Column, out: str, field: str = "coefficient") -> DataFrame:
    bands = factors_of(factors, model, factor).select("band_min", "band_max", F.col(field).alias(out))
    return band_lookup(df, value, bands, [out])


def risk_profile_score(jobs: DataFrame, slices: DataFrame, factors: DataFrame) -> DataFrame:
    """Product of item factors, mean per job, banded to a rank; non-US or zero-limit jobs score 0."""
    versions = bound_versions(jobs)
    items = effective_items(versions, slices).filter(F.col("is_inactive") == 0)
    v = versions.select("job_id", "insured_country", "insured_birth_date", F.col("trans_eff_date").alias("_at"))
    it = items.select("job_id", "fixed_id", "item_class", "risk_state", F.col("item_limit").cast("double").alias("_limit"), "item_limit").join(
        v.select("job_id", "insured_birth_date", "_at"), "job_id"
    )
    it = it.withColumn("_age", F.floor(F.datediff(F.to_date("_at"), F.col("insured_birth_date")) / F.lit(365.25)))
    it = _level_lookup(it, factors, "risk_profile", "item_class", "item_class", "_f_class")
    it = _level_lookup(it.withColumnRenamed("risk_state", "state"), factors, "risk_profile", "state", "state", "_f_state")
    it = _band(it, factors, "risk_profile", "item_limit", F.col("_limit"), "_f_limit")
    it = _band(it, factors, "risk_profile", "insured_age", F.col("_age").cast("double"), "_f_age")
    # factors have few decimals; as narrow ones their product stays exact and is rounded once
    f_class, f_state, f_limit, f_age = (exact(F.col(c)).cast("decimal(8,4)") for c in ("_f_class", "_f_state", "_f_limit", "_f_age"))
    score = F.round(f_class * f_state * f_limit * f_age, 3)
    per_job = it.withColumn("_score", score).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("_score").alias("_mean"), F.sum("item_limit").alias("_limits")
    )
    j = v.join(per_job, "job_id", "left")
    zero = (F.col("insured_country") != "US") | F.coalesce(F.col("_limits") == 0, F.lit(True))
    j = j.select("job_id", F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
                 F.when(zero, F.lit(0.0)).otherwise(F.round(F.col("_mean"), 3).cast("double")).alias("risk_score"))
    return _band(j, factors, "risk_profile", "score_band", F.col("risk_score"), "risk_rank", "rank_value").select("job_id", "n_items", "risk_score", "risk_rank")


def lifetime_value_score(jobs: DataFrame, slices: DataFrame, factors: DataFrame) -> DataFrame:
    """exp(intercept + rounded betas) for the latest bound version of each policy, banded to a rank."""
    versions = bound_versions(jobs)
    w = Window.partitionBy("policy_number").orderBy(F.col("term_number").desc(), F.col("model_number").desc(), F.col("job_id").desc())
    latest = versions.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    items = effective_items(latest, slices)
    iw = Window.partitionBy("job_id").orderBy(F.col("item_limit").desc(), F.col("item_number").asc())
    top_item = items.withColumn("_n", F.row_number().over(iw)).filter("_n = 1").select("job_id", "item_class")
    p = latest.select("policy_number", "job_id", "product_code",
                      F.floor(F.datediff(F.to_date("trans_eff_date"), F.to_date("original_eff_date")) / F.lit(365.25)).alias("_tenure"))
    p = p.join(top_item, "job_id", "left")
    p = _level_lookup(p, factors, "ltv", "item_class", "item_class", "_b_class")
    p = _level_lookup(p, factors, "ltv", "product", "product_code", "_b_product")
    p = _band(p, factors, "ltv", "tenure_years", F.col("_tenure").cast("double"), "_b_tenure")
    intercept = factors_of(factors, "ltv", "intercept").agg(F.max("coefficient")).first()[0]
    p = p.withColumn("_intercept", F.lit(intercept).cast("double"))

    def beta(c: str) -> Column:
        return F.coalesce(F.round(F.col(c), 3), F.lit(0.0))

    ltv = F.exp(F.coalesce(F.col("_intercept"), F.lit(0.0)) + beta("_b_class") + beta("_b_tenure") + beta("_b_product"))
    out = p.select("policy_number", "job_id", ltv.alias("ltv"))
    return _band(out, factors, "ltv", "ltv_band", F.col("ltv"), "ltv_rank", "rank_value").select("policy_number", "job_id", "ltv", "ltv_rank")


def keyword_dictionary(factors: DataFrame) -> dict[str, list[str]]:
    """Keyword classes from the model table (bounded metadata, checked before collecting)."""
    kw = factors.filter(F.col("model_name") == "keyword").select("factor_name", "level_value").limit(MAX_KEYWORDS + 1).collect()
    if len(kw) > MAX_KEYWORDS:
        raise ValueError(f"keyword dictionary exceeds {MAX_KEYWORDS} entries")
    out: dict[str, list[str]] = {}
    for cls, word in kw:
        if cls is not None and word:
            out.setdefault(cls, []).append(word)
    return out


def occurrences(text: Column, word: str) -> Column:
    """Non-overlapping, case-insensitive occurrences of a literal word."""
    w = word.lower()
    return ((F.length(text) - F.length(F.replace(text, F.lit(w), F.lit("")))) / F.lit(len(w))).cast("bigint")


def keyword_classify(df: DataFrame, text_col: str, dictionary: dict[str, list[str]], default: str = "other") -> DataFrame:
    """The class whose keywords occur most often; ties joined by '_' in ascending order."""
    text = F.lower(F.col(text_col))
    classes = sorted(dictionary)
    counts = {c: sum((occurrences(text, w) for w in dictionary[c]), F.lit(0).cast("bigint")) for c in classes}
    best = F.greatest(*counts.values()) if len(classes) > 1 else next(iter(counts.values()))
    winners = F.concat_ws("_", *[F.when(counts[c] == best, F.lit(c)) for c in classes])
    none = F.col(text_col).isNull() | (F.coalesce(best, F.lit(0)) == 0)
    return df.withColumn("keyword_class", F.when(none, F.lit(default)).otherwise(winners)).withColumn(
        "max_count", F.when(none, F.lit(0)).otherwise(best).cast("bigint")
    )


#: Right-closed limit bins per coverage type: (upper edge, label); the last bin is open-ended.
SCHEDULED_BINS = [(1000, "0-1000"), (5000, "1000-5000"), (25000, "5000-25000"), (None, "25000+")]
OTHER_BINS = [(500, "0-500"), (2500, "500-2500"), (None, "2500+")]


def bin_values(value: Column, bins: list) -> Column:
    """Right-closed bins from 0; negative or null values get null."""
    expr = None
    for edge, label in bins:
        cond = value <= F.lit(edge) if edge is not None else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNull() | (value < 0), F.lit(None).cast("string")).otherwise(expr)


def bin_item_limits(slices: DataFrame) -> DataFrame:
    limit = F.col("item_limit")
    band = F.when(F.col("coverage_type_code") == "SCH", bin_values(limit, SCHEDULED_BINS)).otherwise(bin_values(limit, OTHER_BINS))
    return slices.select("slice_id", "coverage_type_code", band.alias("limit_band"))


def clean_feature_name(col: Column) -> Column:
    return F.replace(F.regexp_replace(col, r"[/+#|]", "_"), F.lit(" "), F.lit(""))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null values with exact counts, ties by value; rank 1..k."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col("approx_count").desc(), F.col(col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_pivot(slices: DataFrame, k: int = 4) -> DataFrame:
    """Top-k feature names as a per-slice map of the greatest value per name."""
    feats = slices.select("slice_id", F.explode("features").alias("f")).select(
        "slice_id", clean_feature_name(F.col("f.name")).alias("name"), F.col("f.value").alias("value")
    )
    names = [r[0] for r in top_values(feats, "name", k).select("name").collect()]
    per = feats.filter(F.col("name").isin(*names)).groupBy("slice_id", "name").agg(F.max("value").alias("value"))
    return per.groupBy("slice_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "value")))).alias("attributes"))


def approx_top_feature_names(slices: DataFrame, k: int = 4) -> DataFrame:
    names = slices.select(F.explode("features").alias("f")).select(F.col("f.name").alias("name"))
    return top_values(names, "name", k).select("rank", "name", "approx_count")


def hash_keys(jobs: DataFrame) -> DataFrame:
    src = F.lit(POLICY_SOURCE)
    return jobs.select(
        "job_id", "bq_load_date",
        hash_key(src, F.col("job_number")).alias("transaction_key"),
        hash_key(src, F.col("job_number"), F.col("agency_code")).alias("agency_key"),
        content_key(F.col("policy_number"), F.col("agency_code"), F.col("insured_state")).alias("content_key"),
    )


# --- jobs over the lake tables -------------------------------------------------


def run_risk_profile_score(spark: SparkSession, d: str) -> DataFrame:
    return risk_profile_score(read_table(spark, d, "policy_jobs"), read_table(spark, d, "item_slices"), read_table(spark, d, "model_factors"))


def run_lifetime_value_score(spark: SparkSession, d: str) -> DataFrame:
    return lifetime_value_score(read_table(spark, d, "policy_jobs"), read_table(spark, d, "item_slices"), read_table(spark, d, "model_factors"))


def run_keyword_classify_items(spark: SparkSession, d: str) -> DataFrame:
    dictionary = keyword_dictionary(read_table(spark, d, "model_factors"))
    return keyword_classify(read_table(spark, d, "item_slices"), "description", dictionary).select("slice_id", "keyword_class", "max_count")


def run_bin_item_limits(spark: SparkSession, d: str) -> DataFrame:
    return bin_item_limits(read_table(spark, d, "item_slices"))


def run_feature_pivot(spark: SparkSession, d: str) -> DataFrame:
    return feature_pivot(read_table(spark, d, "item_slices"))


def run_approx_top_feature_names(spark: SparkSession, d: str) -> DataFrame:
    return approx_top_feature_names(read_table(spark, d, "item_slices"))


def run_hash_keys(spark: SparkSession, d: str) -> DataFrame:
    return hash_keys(read_table(spark, d, "policy_jobs"))


def policy_risk_group(postings: DataFrame, jobs: DataFrame, groups: DataFrame) -> DataFrame:
    """Premium-weighted mean risk group per policy term, carried into unscored terms; latest term kept.

    ``groups`` holds (job_id, risk_group). Each term's group is the mean of its
    versions' groups weighted by their direct written premium, rounded to a whole
    group. A term without any scored, premium-bearing version takes the group of
    the policy's latest earlier scored term. One row per policy: its latest term.
    """
    versions = bound_versions(jobs).select("job_id", "policy_number", "term_number")
    prem = postings.filter((F.col("business_type") == "Direct") & (F.col("charge_group") == "Premium")).groupBy("job_id").agg(
        F.sum("amount").cast("double").alias("_premium")
    )
    v = versions.join(prem, "job_id", "left").join(groups, "job_id", "left")
    weighted = F.sum(F.when(F.col("risk_group").isNotNull() & (F.col("_premium") > 0), F.col("_premium") * F.col("risk_group")))
    weight = F.sum(F.when(F.col("risk_group").isNotNull() & (F.col("_premium") > 0), F.col("_premium")))
    terms = v.groupBy("policy_number", "term_number").agg(F.round(weighted / weight, 0).cast("bigint").alias("scored_group"), F.sum("_premium").alias("term_premium"))
    w = Window.partitionBy("policy_number").orderBy("term_number").rowsBetween(Window.unboundedPreceding, 0)
    terms = terms.withColumn("risk_group", F.last("scored_group", ignorenulls=True).over(w)).withColumn(
        "carried", F.col("scored_group").isNull() & F.col("risk_group").isNotNull()
    )
    latest = Window.partitionBy("policy_number").orderBy(F.col("term_number").desc())
    return terms.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").select(
        "policy_number", "term_number", "term_premium", "risk_group", "carried"
    )


def run_policy_risk_group(spark: SparkSession, d: str) -> DataFrame:
    """Risk groups are the risk-profile ranks of each bound version, derived from the same tables."""
    jobs = read_table(spark, d, "policy_jobs")
    ranks = risk_profile_score(jobs, read_table(spark, d, "item_slices"), read_table(spark, d, "model_factors")).select(
        "job_id", F.col("risk_rank").alias("risk_group")
    )
    return policy_risk_group(read_table(spark, d, "premium_postings"), jobs, ranks)


def territory_factor(census: DataFrame, bands: DataFrame, clamp: float = 3.0) -> DataFrame:
    """Per postal code: product of banded factors, rounded to 3 places, then banded to a rank.

    ``census`` holds (postal_code, density, vehicles, giving, income); ``bands`` holds
    (factor_name, band_min, band_max, coefficient, rank_value) with factor names
    ``density``, ``vehicles``, ``giving_minus_income`` and ``territory_band``. The
    giving-minus-income score is clamped to [-clamp, clamp] before banding.
    """
    def factor(df: DataFrame, name: str, value: Column, out: str) -> DataFrame:
        b = bands.filter(F.col("factor_name") == name).select("band_min", "band_max", F.col("coefficient").alias(out))
        return band_lookup(df, value, b, [out])

    gap = F.greatest(F.lit(-clamp), F.least(F.lit(clamp), F.col("giving") - F.col("income")))
    t = factor(census, "density", F.col("density"), "_f_density")
    t = factor(t, "vehicles", F.col("vehicles"), "_f_vehicles")
    t = factor(t, "giving_minus_income", gap, "_f_gap")
    t = t.withColumn("territory_factor", F.round(exact(F.col("_f_density")) * exact(F.col("_f_vehicles")) * exact(F.col("_f_gap")), 3).cast("double"))
    rank = bands.filter(F.col("factor_name") == "territory_band").select("band_min", "band_max", F.col("rank_value").alias("territory_rank"))
    return band_lookup(t, F.col("territory_factor"), rank, ["territory_rank"]).select("postal_code", "territory_factor", "territory_rank")
