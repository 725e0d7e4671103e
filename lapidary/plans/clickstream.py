"""Clickstream products: dedup, canonical events, sessions, funnels, usage and signals.

Web events are exported with retries (a repeated ``insert_id`` with a later
``ingested_ts``), inconsistent event spellings, sentinel channels and one shared
tracking id that carries a large share of all rows. Per-user work therefore uses
partial aggregation or the range-chunked scan of :mod:`lapidary.operators.scan`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions.cleanse import scrub_text
from lapidary.functions.events import (
    FUNNEL_STEPS, as_number, canonical_event, first_param, seconds_between, segment_after, url_path, url_query_params,
    wall_clock_to_utc,
)
from lapidary.operators.scan import running_change_count
from lapidary.session import work_dir
from lapidary.sources.store import write_day_partitions
from lapidary.sources.tables import read_table

#: Tracking ids of synthetic monitoring traffic, left out of product metrics.
TEST_TRACKING_IDS = ["0f3c9a7e51b2-4d6e8a-hot-77c1"]

#: Loss causes that label a fraud-model application positive.
THEFT_WORDS = ["theft", "crime", "robbery", "lost", "mysterious"]

EVENT_COLUMNS = ["distinct_id", "event", "time_central", "current_url", "acquisition_channel", "zip_postal_code",
                 "state_province", "num_items", "total_value_of_items", "item_types", "item_values", "application_id",
                 "properties", "ingested_ts"]


def _events(spark, d):
    return read_table(spark, d, "web_events")


def first_copies(events: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per insert id: the earliest ingested copy, with the number of copies.

    ``min_by`` aggregates partially on the map side, so resent events of a hot id
    are reduced before the shuffle.
    """
    cols = cols or [c for c in events.columns if c != "insert_id"]
    picked = events.groupBy("insert_id").agg(
        F.min_by(F.struct(*cols), F.col("ingested_ts")).alias("_r"), F.count(F.lit(1)).alias("n_copies")
    )
    return picked.select("insert_id", *[F.col(f"_r.{c}").alias(c) for c in cols], "n_copies")


def latest_first(*cols: str) -> F.Column:
    """Order for "latest row": later time, then greater insert id; copies of one event
    (same time and insert id) resolve to the first ingested copy."""
    return F.struct(*[F.col(c) for c in cols], (-F.unix_micros("ingested_ts")).alias("_first_ingested"))


def earliest_first(*cols: str) -> F.Column:
    """Order for "earliest row"; copies of one event resolve to the first ingested copy."""
    return F.struct(*[F.col(c) for c in cols], F.col("ingested_ts"))


def with_canonical(events: DataFrame) -> DataFrame:
    return events.withColumn("event", canonical_event(F.col("event")))


def canonical_event_names(events: DataFrame) -> DataFrame:
    counts = events.groupBy(F.col("event").alias("raw_event")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_event", canonical_event(F.col("raw_event")).alias("canonical_event"), "n_rows")


def dedupe_events(events: DataFrame) -> DataFrame:
    return first_copies(events, ["distinct_id", "event", "time_central", "ingested_ts"])


def sessionize(events: DataFrame) -> DataFrame:
    """Number each user's sessions: a new one at a quote start or a basket change.

    Rows sort by basket attributes before time (zip, state, items, value, time),
    ascending with nulls first; a comparison with a null is no change.
    """
    keep = ["insert_id", "ingested_ts", "distinct_id", "time_central", "event", "zip_postal_code", "state_province",
            "num_items", "total_value_of_items", "acquisition_channel"]
    e = with_canonical(events.select(*keep)).select(
        "*",
        F.substring_index(F.col("zip_postal_code"), "-", 1).alias("_zip5"),
        F.coalesce(F.col("state_province"), F.lit("None")).alias("_st"),
        as_number(F.col("num_items")).alias("_n"),
        as_number(F.col("total_value_of_items")).alias("_v"),
    )
    order = [F.col(c) for c in ["_zip5", "_st", "_n", "_v", "time_central", "insert_id", "ingested_ts"]]
    out = running_change_count(e, "distinct_id", order, F.col("event") == "Quote Started", ["_zip5", "_n", "_v"], "session_number")
    return out.drop("_zip5", "_st", "_n", "_v")


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Per session: latest time of each stage, seconds between stages, converted flag, profile."""
    stage_cols = {
        "Quote Started": "quote_started_ts", "Quote Finished": "quote_finished_ts",
        "Application Started": "application_started_ts", "Application Finished": "application_finished_ts",
    }
    order = earliest_first("time_central", "insert_id")

    def earliest_known(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    agg = sessions.groupBy("distinct_id", "session_number").agg(
        *[F.max(F.when(F.col("event") == k, F.col("time_central"))).alias(v) for k, v in stage_cols.items()],
        earliest_known("acquisition_channel"), earliest_known("zip_postal_code"), earliest_known("state_province"),
    )

    def gap(a: str, b: str):
        return F.coalesce(seconds_between(F.col(b).cast("timestamp"), F.col(a).cast("timestamp")), F.lit(0)).cast("bigint")

    any_stage = F.coalesce(*[F.col(v) for v in stage_cols.values()]).isNotNull()
    return agg.filter(any_stage).select(
        "distinct_id", "session_number", *stage_cols.values(),
        gap("quote_started_ts", "quote_finished_ts").alias("secs_quote"),
        gap("quote_finished_ts", "application_started_ts").alias("secs_to_application"),
        gap("application_started_ts", "application_finished_ts").alias("secs_application"),
        F.col("application_finished_ts").isNotNull().alias("converted"),
        "acquisition_channel", "zip_postal_code", "state_province",
    )


def write_funnel(spark: SparkSession, funnel: DataFrame, target: str) -> DataFrame:
    """Replace the reporting window's months in the funnel table (dynamic partition overwrite)."""
    month = F.date_format(F.coalesce("quote_started_ts", "quote_finished_ts", "application_started_ts", "application_finished_ts"), "yyyy-MM")
    write_day_partitions(funnel.withColumn("report_month", month), target, "report_month")
    return spark.read.parquet(target).drop("report_month")


def _basket_stats(basket_types, basket_values):
    types = F.array_distinct(F.filter(F.transform(F.split(basket_types, ","), lambda x: F.trim(x)), lambda x: x != ""))
    values = F.filter(F.transform(F.split(basket_values, ","), lambda x: F.trim(x).try_cast("double")), lambda x: x.isNotNull())
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    ss = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    has = basket_values.isNotNull()
    return {
        "n_item_types": F.when(has & basket_types.isNotNull(), F.size(types)).cast("int"),
        "value_min": F.when(has, F.array_min(values)),
        "value_max": F.when(has, F.array_max(values)),
        "value_mean": F.when(has & (n > 0), mean),
        "value_sum": F.when(has & (n > 0), total),
        "value_stddev": F.when(has & (n > 1), F.sqrt(ss / (n - 1))),
    }


def daily_usage_summary(events: DataFrame) -> DataFrame:
    used = ["distinct_id", "event", "time_central", "item_types", "item_values"]
    e = with_canonical(first_copies(events, used)).withColumn("day", F.to_date("time_central"))
    order = F.struct("time_central", "insert_id")
    g = e.groupBy("distinct_id", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event") == "Page View").alias("n_page_views"),
        F.max(F.col("event") == "Quote Started").alias("has_quote_started"),
        F.max(F.col("event") == "Application Finished").alias("has_application_finished"),
        F.max_by(F.struct("item_types", "item_values"), F.when(F.col("item_values").isNotNull(), order)).alias("_basket"),
    ).filter(F.col("n_page_views") > 0)
    stats = _basket_stats(F.col("_basket.item_types"), F.col("_basket.item_values"))
    return g.select("distinct_id", "day", "n_events", "n_page_views", "has_quote_started", "has_application_finished",
                    *[v.alias(k) for k, v in stats.items()])


def personalization_profile(events: DataFrame) -> DataFrame:
    e = with_canonical(events)
    agents = (
        e.filter((F.col("event") == "Application Finished") & F.col("application_id").isNotNull())
        .select("distinct_id", "application_id").distinct()
        .groupBy("distinct_id").count().filter(F.col("count") > 1).select("distinct_id")
    )
    step_idx = F.coalesce(*[F.when(F.col("event") == s, F.lit(i)) for i, s in enumerate(FUNNEL_STEPS)])
    steps = F.array(*[F.lit(s) for s in FUNNEL_STEPS])
    order = latest_first("time_central", "insert_id")
    g = e.join(agents, "distinct_id", "left_anti").groupBy("distinct_id").agg(
        F.max(step_idx).alias("_step"),
        F.max_by(F.col("item_types"), F.when(F.col("item_types").isNotNull(), order)).alias("_types"),
        F.max("time_central").alias("last_event_ts"),
    )
    return g.select(
        "distinct_id",
        F.when(F.col("_step").isNotNull(), F.element_at(steps, (F.col("_step") + 1).cast("int"))).alias("furthest_step"),
        F.trim(F.split_part(F.col("_types"), F.lit(","), F.lit(1))).alias("basket_category"),
        "last_event_ts",
    )


def product_activity(events: DataFrame, excluded: list[str]) -> DataFrame:
    e = with_canonical(first_copies(events, ["distinct_id", "event", "time_central"])).filter(~F.col("distinct_id").isin(*excluded)).withColumn("day", F.to_date("time_central"))
    daily = e.groupBy("day").agg(
        F.count_distinct("distinct_id").alias("active_users"),
        F.count_if(F.col("event") == "Page View").alias("page_views"),
        F.count_if(F.col("event") == "Login").alias("logins"),
    )
    firsts = e.groupBy("distinct_id").agg(F.min("time_central").alias("_first")).groupBy(F.to_date("_first").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users")
    )
    return daily.join(firsts, "day", "left").select(
        "day", "active_users", "page_views", "logins", F.coalesce(F.col("new_users"), F.lit(0)).cast("bigint").alias("new_users")
    )


def metric_drift_check(events: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    daily = first_copies(events, ["time_central"]).groupBy(F.to_date("time_central").alias("day")).agg(F.count(F.lit(1)).alias("n_events"))
    before = daily.select(F.date_add("day", 7).alias("day"), F.col("n_events").alias("n_events_7d_before"))
    j = daily.join(before, "day", "inner").withColumn("ratio", F.col("n_events") / F.col("n_events_7d_before"))
    return j.filter((F.col("ratio") < low) | (F.col("ratio") > high)).select("day", "n_events", "n_events_7d_before", "ratio")


def parse_event_urls(events: DataFrame) -> DataFrame:
    params = url_query_params(F.col("current_url"))
    path = url_path(F.col("current_url"))
    segs = F.split(path, "/")
    return events.select(
        "insert_id", "ingested_ts",
        first_param(params, "utm_source").alias("utm_source"),
        first_param(params, "utm_medium").alias("utm_medium"),
        first_param(params, "utm_campaign").alias("utm_campaign"),
        path.alias("url_path"),
        segment_after(segs, "policy", 1).alias("policy_number"),
        segment_after(segs, "policy", 2).alias("activity"),
    )


def normalize_event_times(events: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    utc = wall_clock_to_utc(F.col("time_central"), zone)
    return events.select("insert_id", "ingested_ts", utc.alias("time_utc")).withColumn(
        "ingest_delay_seconds", seconds_between(F.col("ingested_ts"), F.col("time_utc"))
    )


def fraud_features(events: DataFrame, claims: DataFrame) -> DataFrame:
    """Features per finished web application, labelled by a theft or lost-item claim within a year."""
    e = with_canonical(events)
    finished = e.filter((F.col("event") == "Application Finished") & F.col("application_id").isNotNull())
    first = finished.groupBy("application_id").agg(
        F.min_by(F.struct("time_central", "distinct_id", "properties"), earliest_first("time_central", "insert_id")).alias("_f")
    )
    apps = first.select("application_id", F.col("_f.time_central").alias("submitted_ts"), F.col("_f.distinct_id").alias("distinct_id"),
                        F.col("_f.properties").alias("_props"))
    of_apps = e.join(apps.select("application_id"), "application_id", "left_semi")
    order = latest_first("time_central", "insert_id")
    basket = of_apps.groupBy("application_id").agg(
        F.max_by(F.struct("num_items", "total_value_of_items"), F.when(F.col("num_items").isNotNull(), order)).alias("_b"),
        F.min(F.when(F.col("current_url").rlike(r"/apply/policy/[^/?#]+/"), F.regexp_extract("current_url", r"/apply/policy/([^/?#]+)/", 1))).alias("policy_number"),
    )
    feats = apps.join(basket, "application_id", "left").select(
        "application_id", "distinct_id", "submitted_ts", F.hour("submitted_ts").alias("hour_submitted"),
        as_number(F.col("_b.num_items")).alias("n_items"), as_number(F.col("_b.total_value_of_items")).alias("total_value"),
        F.get_json_object("_props", "$.browser").alias("browser"),
        F.get_json_object("_props", "$.screen_width").try_cast("bigint").alias("screen_width"),
        "policy_number",
    )
    theft = claims.filter(F.lower(F.col("loss_cause")).rlike("|".join(THEFT_WORDS))).select(
        F.col("policy_number").alias("_cp"), "loss_date"
    )
    hit = feats.join(
        theft,
        (F.col("policy_number") == F.col("_cp"))
        & (F.col("loss_date") >= F.col("submitted_ts"))
        & (F.col("loss_date") <= F.col("submitted_ts") + F.expr("INTERVAL 365 DAYS")),
        "left_semi",
    ).select("application_id", F.lit(True).alias("label"))
    return feats.join(hit, "application_id", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(False)))


# --- jobs over the lake tables -------------------------------------------------


def run_canonical_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_event_names(_events(spark, tables_dir))


def run_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_events(_events(spark, tables_dir))


def run_sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize(_events(spark, tables_dir)).select("insert_id", "ingested_ts", "distinct_id", "time_central", "session_number")


def run_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    funnel = conversion_funnel(sessionize(_events(spark, tables_dir)))
    return write_funnel(spark, funnel, work_dir(spark, "conversion_funnel"))


def run_daily_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_usage_summary(_events(spark, tables_dir))


def run_personalization_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personalization_profile(_events(spark, tables_dir))


def run_product_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_activity(_events(spark, tables_dir), TEST_TRACKING_IDS)


def run_metric_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_drift_check(_events(spark, tables_dir))


def run_parse_event_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_event_urls(_events(spark, tables_dir))


def run_normalize_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_event_times(_events(spark, tables_dir))


def run_fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_features(_events(spark, tables_dir), read_table(spark, tables_dir, "claim_headers"))


def run_scrub_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _events(spark, tables_dir)
    return e.select("insert_id", "ingested_ts", scrub_text(F.col("item_types")).alias("item_types"), scrub_text(F.col("item_values")).alias("item_values"))
