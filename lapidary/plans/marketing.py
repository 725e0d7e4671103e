"""Marketing, distribution and service products built on the lake tables.

These jobs join policy, account, clickstream, firm and claim data into reports.
Where the lake lacks an input (a plan, opt-out lists, building ages) the job
takes it as an argument and the lake job passes what the tables can supply.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions.cleanse import null_sentinels, zip5_prefix
from lapidary.functions.events import canonical_event, first_param, url_query_params
from lapidary.functions.similarity import fuzzy_scores, prepare
from lapidary.operators.changes import extract_as_of
from lapidary.operators.relational import drop_copies
from lapidary.operators.scan import carry_last_known, previous_values
from lapidary.plans.policy import bound_versions, newest_snapshot
from lapidary.plans.responses import rating_attributes_to_columns
from lapidary.sources.tables import read_table
from lapidary.plans.claims import accounting_ts, claim_measures
from lapidary.plans.policy import direct_premium, earned_premium
from lapidary.plans.responses import valid_documents

AS_OF = dt.date(2024, 12, 31)

#: Loss causes that qualify a package policy for the water-loss programme.
WATER_CAUSES = ["water", "flood", "sprinkler"]
#: Job statuses from earliest to furthest in the underwriting flow.
STATUS_ORDER = ["Draft", "Quoted", "Declined", "Withdrawn", "Bound"]
#: Rating inputs that act as rate modifiers (1 is neutral).
RATE_MODIFIERS = ["territory_factor", "item_class_factor", "deductible_factor", "alarm_credit", "safe_credit"]
#: Keywords searched on web pages, and the social networks whose first link is kept.
SITE_KEYWORDS = ["jewelry", "diamond", "repair", "watch"]
SOCIAL_NETWORKS = {"facebook": "facebook.com", "instagram": "instagram.com", "twitter": "twitter.com", "linkedin": "linkedin.com"}


# --- agency conflicts ------------------------------------------------------------


def agency_conflicts(jobs: DataFrame, as_of: dt.date = AS_OF, grace_days: int = 30, proposal_days: int = 90) -> DataFrame:
    """Accounts protected by two or more agencies, and early leads on protected accounts.

    An agency protects an account through a bound policy in force within the grace
    period (not cancelled by ``as_of``) or through a quote under ``proposal_days``
    old. A conflict is protection by two or more agencies; a warning is a draft
    by another agency on a protected account.
    """
    every_job = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"])
    snap = every_job.filter(F.col("agency_code").isNotNull())
    day = F.lit(as_of)
    bound = snap.filter(F.col("transaction_status") == "Bound")
    cancelled = every_job.filter((F.col("transaction_status") == "Bound") & (F.col("tran_type") == "Cancellation") & (F.to_date("cancel_eff_date") <= day)).select(
        "policy_number", "term_number").distinct()
    active = bound.filter((F.to_date("period_eff_date") <= day) & (F.date_add(F.to_date("period_end_date"), grace_days) >= day)).join(
        cancelled, ["policy_number", "term_number"], "left_anti"
    )
    proposals = snap.filter((F.col("transaction_status") == "Quoted") & (F.datediff(day, F.to_date("trans_eff_date")).between(0, proposal_days - 1)))
    protectors = active.select("account_number", "agency_code").unionByName(proposals.select("account_number", "agency_code")).distinct()
    per_account = protectors.groupBy("account_number").agg(F.array_sort(F.collect_set("agency_code")).alias("agencies"))
    conflicts = per_account.filter(F.size("agencies") >= 2).select(
        "account_number", F.lit("conflict").alias("kind"), F.array_join("agencies", ",").alias("agencies"), F.lit(None).cast("string").alias("lead_agency")
    )
    leads = snap.filter(F.col("transaction_status") == "Draft").select("account_number", F.col("agency_code").alias("lead_agency")).distinct()
    warnings = leads.join(per_account, "account_number").filter(~F.array_contains("agencies", F.col("lead_agency"))).select(
        "account_number", F.lit("warning").alias("kind"), F.array_join("agencies", ",").alias("agencies"), "lead_agency"
    )
    return conflicts.unionByName(warnings)


# --- address change matching --------------------------------------------------------


ADDRESS_FIELDS = ["address_line1", "city", "state", "postal_code"]


def address_change_match(changes: DataFrame, held_as_of: dt.date, threshold: int = 60) -> DataFrame:
    """Compare address moves after ``held_as_of`` with the address held on that day.

    A move is a change whose address differs from the key's previous image. Each
    field of the old and the new address is scored against the held one by
    token-sort ratio; an address matches when every field reaches the threshold.
    The move is matched when the new address matches.
    """
    addr = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ADDRESS_FIELDS])
    live = changes.filter(F.col("sys_change_operation") != "D").select("account_id", "ct_id", "load_date", *ADDRESS_FIELDS).withColumn("_addr", addr)
    moves = previous_values(live, "account_id", [F.col("ct_id"), F.col("load_date")], [*ADDRESS_FIELDS, "_addr"], prefix="old_")
    moves = moves.withColumnRenamed("old__addr", "_old_addr")
    moves = moves.filter((F.col("load_date") > F.lit(held_as_of)) & F.col("_old_addr").isNotNull() & (F.col("_addr") != F.col("_old_addr")))
    held = extract_as_of(changes, "account_id", "ct_id", "load_date", held_as_of, ADDRESS_FIELDS).select(
        "account_id", *[F.col(c).alias(f"held_{c}") for c in ADDRESS_FIELDS]
    )
    j = moves.join(held, "account_id", "inner")
    for c in ADDRESS_FIELDS:
        j = j.withColumn(f"new_{c}_score", fuzzy_scores(prepare(F.col(c)), prepare(F.col(f"held_{c}")))["token_sort"])
        j = j.withColumn(f"old_{c}_score", fuzzy_scores(prepare(F.col(f"old_{c}")), prepare(F.col(f"held_{c}")))["token_sort"])
    new_ok = F.lit(True)
    old_ok = F.lit(True)
    for c in ADDRESS_FIELDS:
        new_ok = new_ok & F.coalesce(F.col(f"new_{c}_score") >= threshold, F.lit(False))
        old_ok = old_ok & F.coalesce(F.col(f"old_{c}_score") >= threshold, F.lit(False))
    return j.select("account_id", "ct_id", "load_date", F.col("old_address_line1"), F.col("address_line1").alias("new_address_line1"),
                    old_ok.alias("old_matches_held"), new_ok.alias("new_matches_held"), new_ok.alias("matched"),
                    *[F.col(f"new_{c}_score") for c in ADDRESS_FIELDS])


# --- programme enrolments -------------------------------------------------------------


def match_enrollments(enrollments: DataFrame, locations: DataFrame, opt_outs: DataFrame | None = None, threshold: int = 50) -> DataFrame:
    """Drop opt-outs, then match each enrolment to the insured location in its ZIP with
    the best partial address score, accepted above ``threshold``."""
    e = enrollments if opt_outs is None else enrollments.join(opt_outs.select("source_key"), "source_key", "left_anti")
    e = e.select(F.col("record_id").alias("enrollment_id"), zip5_prefix(F.col("postal_code")).alias("zip5"), prepare(F.col("address_line1")).alias("_a"))
    loc = locations.select(F.col("record_id").alias("location_id"), zip5_prefix(F.col("postal_code")).alias("zip5"), prepare(F.col("address_line1")).alias("_b"))
    s = e.join(loc, "zip5").withColumn("address_partial", fuzzy_scores(F.col("_a"), F.col("_b"))["partial"])
    w = Window.partitionBy("enrollment_id").orderBy(F.col("address_partial").desc(), "location_id")
    best = s.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
    return best.filter(F.col("address_partial") > threshold).select("enrollment_id", "location_id", "zip5", "address_partial")


# --- clickstream engagement --------------------------------------------------------------


def email_engagement(events: DataFrame, winback_marker: str = "winback") -> DataFrame:
    """Email opens and email clicks, each tied to the campaign current at event time.

    A click is a visit whose URL carries ``utm_medium=email``; its campaign is the
    URL's ``utm_campaign``. An open carries no campaign and takes the campaign of
    the user's latest email click at or before it (an as-of lookup per user). The
    win-back view keeps events of campaigns whose name contains ``winback_marker``.
    """
    params = url_query_params(F.col("current_url"))
    e = events.select("insert_id", "ingested_ts", "distinct_id", "time_central", canonical_event(F.col("event")).alias("event"),
                      F.lower(first_param(params, "utm_medium")).alias("_medium"), first_param(params, "utm_campaign").alias("_campaign"))
    e = e.filter((F.col("event") == "Email Open") | (F.col("_medium") == "email"))
    e = e.withColumn("engagement", F.when(F.col("event") == "Email Open", "open").otherwise("click"))
    e = e.withColumn("_click_campaign", F.when(F.col("engagement") == "click", F.col("_campaign")))
    order = [F.col("time_central"), F.when(F.col("engagement") == "click", 0).otherwise(1), F.col("insert_id"), F.col("ingested_ts")]
    tied = carry_last_known(e, "distinct_id", order, "_click_campaign", "campaign")
    return tied.select("insert_id", "distinct_id", "time_central", "engagement", "campaign",
                       F.coalesce(F.lower(F.col("campaign")).contains(winback_marker), F.lit(False)).alias("is_winback"))


# --- quotes and underwriting --------------------------------------------------------------


def _quote_jobs(responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rating items per quote with the policy job the quote number refers to."""
    items = rating_attributes_to_columns(responses)
    snap = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"])
    q = items.withColumn("_qn", F.regexp_replace("quote_number", r"[^0-9]", "").try_cast("bigint"))
    j = snap.withColumn("_qn", F.col("job_number").try_cast("bigint"))
    return q.join(j.select("_qn", "job_id", "policy_number", "account_number", "term_number", "tran_type", "transaction_status"), "_qn", "left")


def quote_conversion(responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per quote type: quotes, converted quotes (a bound version of the quoted term), mean premium."""
    q = _quote_jobs(responses, jobs)
    per_quote = q.groupBy("quote_number", "policy_number", "term_number", "tran_type").agg(F.sum("base_premium").alias("premium"))
    bound_terms = bound_versions(jobs).select("policy_number", "term_number").distinct().withColumn("_bound", F.lit(True))
    pq = per_quote.join(bound_terms, ["policy_number", "term_number"], "left").withColumn("converted", F.coalesce("_bound", F.lit(False)))
    return pq.groupBy(F.coalesce("tran_type", F.lit("unknown")).alias("quote_type")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if("converted").alias("converted_quotes"),
        (F.count_if("converted") / F.count(F.lit(1))).alias("conversion_rate"), F.avg("premium").alias("mean_premium"),
    )


def underwriting_report(jobs: DataFrame, responses: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per account: latest quote, in-force date, furthest status and mean rate modifier.

    The mean modifier ignores neutral modifiers (exactly 1) unless all are neutral.
    """
    snap = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"])
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("transaction_status"))
    day = F.lit(as_of).cast("timestamp_ntz")
    acct = snap.groupBy("account_number").agg(
        F.max(F.when(F.col("transaction_status") == "Quoted", F.col("trans_eff_date"))).alias("latest_quote_date"),
        F.min(F.when((F.col("transaction_status") == "Bound") & (F.col("period_eff_date") <= day) & (day < F.col("period_end_date")), F.col("period_eff_date"))).alias("inforce_date"),
        F.max(rank).alias("_rank"),
    ).withColumn("furthest_status", F.when(F.col("_rank") > 0, F.try_element_at(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("_rank").cast("int"))))
    q = _quote_jobs(responses, jobs).filter(F.col("account_number").isNotNull())
    mods = q.select("account_number", F.explode(F.array(*[F.col(m) for m in RATE_MODIFIERS])).alias("m")).filter(F.col("m").isNotNull())
    mean_mod = mods.groupBy("account_number").agg(
        F.coalesce(F.avg(F.when(F.col("m") != 1.0, F.col("m"))), F.avg("m")).alias("mean_rate_modifier")
    )
    return acct.join(mean_mod, "account_number", "left").select("account_number", "latest_quote_date", "inforce_date", "furthest_status", "mean_rate_modifier")


# --- plan versus actual --------------------------------------------------------------------


def actuals_by_day(jobs: DataFrame, postings: DataFrame, measures: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Counts, written, earned and incurred amounts stacked as (day, segment, measure, value)."""
    v = bound_versions(jobs).filter(F.col("job_close_date").isNotNull())
    sign = F.when(F.col("tran_type") == "Cancellation", -1).when(F.col("tran_type") == "PolicyChange", 0).otherwise(1)
    counts = v.select(F.to_date("job_close_date").alias("day"), F.col("product_code").alias("segment"), F.lit("policy_count").alias("measure"), sign.cast("double").alias("value"))
    prod = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"]).select("job_id", "product_code")
    dp = direct_premium(postings).join(prod, "job_id", "left")
    written = dp.select(F.coalesce("written_date", F.to_date("posted_ts")).alias("day"), F.coalesce("product_code", F.lit("unknown")).alias("segment"),
                        F.lit("written").alias("measure"), F.col("amount").cast("double").alias("value"))
    earned = earned_premium(postings, as_of).join(postings.select("posting_id", "job_id", "effective_date"), "posting_id").join(prod, "job_id", "left").select(
        F.col("effective_date").alias("day"), F.coalesce("product_code", F.lit("unknown")).alias("segment"), F.lit("earned").alias("measure"),
        F.col("earned_amount").cast("double").alias("value"))
    amount = F.col("paid") - F.col("recovered") + F.col("reserve") - F.col("recovery_reserve")
    incurred = measures.select(F.to_date("accounting_ts").alias("day"), F.coalesce("product_code", F.lit("unknown")).alias("segment"), F.lit("incurred").alias("measure"), amount.cast("double").alias("value"))
    stacked = counts.unionByName(written).unionByName(earned).unionByName(incurred)
    return stacked.filter(F.col("day") <= F.lit(as_of)).groupBy("day", "segment", "measure").agg(F.sum("value").alias("actual"))


def plan_vs_actual(actuals: DataFrame, plan: DataFrame) -> DataFrame:
    """Full join of actuals to the plan by day, segment and measure; gaps are zero."""
    j = actuals.join(plan, ["day", "segment", "measure"], "full")
    return j.select("day", "segment", "measure", F.coalesce("actual", F.lit(0.0)).alias("actual"), F.coalesce("plan", F.lit(0.0)).alias("plan")).withColumn(
        "variance", F.col("actual") - F.col("plan")
    )


def prior_year_plan(actuals: DataFrame) -> DataFrame:
    """A baseline plan: the same day's actual one year earlier."""
    return actuals.select(F.add_months("day", 12).alias("day"), "segment", "measure", F.col("actual").alias("plan"))


# --- channel attribution ------------------------------------------------------------------


def channel_attribution(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Channel and sub-channel of each new-business job by ordered rules.

    The referral is the earliest insert of another account with the same (cleaned) email made
    on or before the job's close date. Rules, first match wins: an agency code
    gives (Agency, code); a referral gives (Referral, its account number); a known
    source of business gives (Direct, source); otherwise (Unknown, Unknown).
    """
    nb = bound_versions(jobs).filter(F.col("tran_type") == "Submission")
    email = F.lower(F.trim(null_sentinels(F.col("email"))))
    accounts = extract_as_of(changes, "account_id", "ct_id", "load_date", AS_OF, ["account_number", "email"]).select("account_number", email.alias("_email"))
    refs = changes.filter(F.col("sys_change_operation") == "I").select(email.alias("_email"), F.col("account_number").alias("_ref_account"), F.col("updated_ts").alias("_ref_ts")).filter(F.col("_email").isNotNull())
    refs = refs.groupBy("_email", "_ref_account").agg(F.min("_ref_ts").alias("_ref_ts"))
    close = F.coalesce(F.col("job_close_date"), F.col("trans_eff_date"))
    qualifying = (
        nb.select("job_id", "account_number", close.alias("_close"))
        .join(accounts, "account_number", "inner")
        .join(refs, "_email", "inner")
        .filter((F.col("_ref_ts") <= F.col("_close")) & ~F.col("_ref_account").eqNullSafe(F.col("account_number")))
        .groupBy("job_id")
        .agg(F.min_by(F.struct("_ref_ts", "_ref_account"), F.struct("_ref_ts", "_ref_account")).alias("_ref"))
    )
    j = nb.join(qualifying, "job_id", "left")
    sob = null_sentinels(F.col("source_of_business"))
    sob = F.when(sob == "?", None).otherwise(sob)
    referred = F.col("_ref").isNotNull()
    channel = F.when(F.col("agency_code").isNotNull(), "Agency").when(referred, "Referral").when(sob.isNotNull(), "Direct").otherwise("Unknown")
    sub = F.when(F.col("agency_code").isNotNull(), F.col("agency_code")).when(referred, F.col("_ref._ref_account")).when(sob.isNotNull(), sob).otherwise("Unknown")
    return j.select("job_id", "policy_number", "account_number", "job_close_date", channel.alias("channel"), sub.alias("sub_channel"))


# --- claims programmes ----------------------------------------------------------------------


def loss_program_eligibility(claims: DataFrame, jobs: DataFrame, as_of: dt.date = AS_OF, building_ages: DataFrame | None = None, age_limit: int = 35) -> DataFrame:
    """US package (BOP) policies with a water, flood or sprinkler loss in the last 365 days.

    Building and plumbing ages are optional inputs (policy_number, building_age,
    plumbing_age); without them the age flags are null.
    """
    cause = F.lower(F.col("loss_cause"))
    water = F.lit(False)
    for w in WATER_CAUSES:
        water = water | F.coalesce(cause.contains(w), F.lit(False))
    day = F.lit(as_of)
    losses = claims.filter(water & (F.datediff(day, F.to_date("loss_date")).between(0, 364)))
    pol = bound_versions(jobs).filter((F.col("product_code") == "BOP") & (F.col("insured_country") == "US")).select("policy_number", "account_number").distinct()
    agg = losses.groupBy("policy_number").agg(F.count(F.lit(1)).alias("n_water_losses"), F.max("loss_date").alias("last_loss_date"))
    out = pol.join(agg, "policy_number")
    if building_ages is None:
        return out.withColumn("building_over_age", F.lit(None).cast("boolean")).withColumn("plumbing_over_age", F.lit(None).cast("boolean"))
    return out.join(building_ages, "policy_number", "left").select(
        "policy_number", "account_number", "n_water_losses", "last_loss_date",
        (F.col("building_age") > age_limit).alias("building_over_age"), (F.col("plumbing_age") > age_limit).alias("plumbing_over_age"),
    )


def benefit_statement(claims: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF, years: int = 5) -> DataFrame:
    """Per insured business (policy): programme totals, and claims worked over the last
    ``years`` years and in the current year, with payments rounded to hundreds."""
    m = claim_measures(lines, claims).filter(F.col("accounting_ts") < F.lit(as_of + dt.timedelta(days=1)))
    per_claim = m.groupBy("policy_number", "claim_number").agg(
        F.sum(F.col("paid") - F.col("recovered")).alias("net_paid"), F.max("accounting_ts").alias("last_activity")
    )
    start5 = F.lit(dt.date(as_of.year - years + 1, 1, 1)).cast("timestamp_ntz")
    start_cur = F.lit(dt.date(as_of.year, 1, 1)).cast("timestamp_ntz")

    def hundreds(c: Column) -> Column:
        return (F.round(c / 100, 0) * 100).cast("decimal(18,0)")

    return per_claim.groupBy("policy_number").agg(
        F.count(F.lit(1)).alias("claims_total"), hundreds(F.sum("net_paid")).alias("paid_total"),
        F.count_if(F.col("last_activity") >= start5).alias("claims_5y"), hundreds(F.sum(F.when(F.col("last_activity") >= start5, F.col("net_paid")))).alias("paid_5y"),
        F.count_if(F.col("last_activity") >= start_cur).alias("claims_current"),
        hundreds(F.sum(F.when(F.col("last_activity") >= start_cur, F.col("net_paid")))).alias("paid_current"),
    )


# --- call notes ---------------------------------------------------------------------------


def call_center_contacts(responses: DataFrame) -> DataFrame:
    """CRM contacts with call notes: note count and the account or policy number found in them."""
    pages = valid_documents(responses, "crm_contacts").select("response_id", F.from_json(F.get_json_object("body", "$.results"), "array<string>").alias("results"))
    recs = pages.select("response_id", F.explode("results").alias("r")).select(
        "response_id", F.get_json_object("r", "$.id").alias("contact_id"), F.get_json_object("r", "$.properties.email").alias("email"),
        F.get_json_object("r", "$.properties.lifecyclestage").alias("lifecyclestage"), F.get_json_object("r", "$.properties.notes").alias("notes"),
    ).filter(F.trim(F.coalesce("notes", F.lit(""))) != "")
    return recs.select(
        "response_id", "contact_id", "email", "lifecyclestage",
        F.regexp_count("notes", F.lit("(?i)call")).alias("n_calls"),
        F.regexp_substr("notes", F.lit(r"A\d{10}")).alias("account_number"),
        F.regexp_substr("notes", F.lit(r"\d{2}-\d{9}")).alias("policy_number"),
    )


# --- web site signals -------------------------------------------------------------------------


def site_signals(pages: DataFrame, keywords: list[str] = SITE_KEYWORDS, networks: dict[str, str] = SOCIAL_NETWORKS) -> DataFrame:
    """Per domain: keyword presence within one edit, and the first link to each network."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    domain = F.regexp_replace(host, r"^www\.", "")
    text = F.lower(F.regexp_replace("html", r"<[^>]*>", ""))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    p = pages.select("page_id", domain.alias("domain"), words.alias("_words"), F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']([^"']*)["']"""), 1).alias("_links"))

    def near(kw: str) -> Column:
        return F.exists("_words", lambda w: (F.abs(F.length(w) - len(kw)) <= 1) & (F.levenshtein(w, F.lit(kw)) <= 1))

    flags = p.select("domain", *[near(k).alias(f"has_{k}") for k in keywords]).groupBy("domain").agg(*[F.max(f"has_{k}").alias(f"has_{k}") for k in keywords])
    links = p.select("domain", "page_id", F.posexplode("_links").alias("pos", "link"))
    firsts = links.groupBy("domain").agg(*[
        F.min_by("link", F.when(F.lower("link").contains(host_), F.struct("page_id", "pos"))).alias(f"{name}_url") for name, host_ in networks.items()
    ])
    return flags.join(firsts, "domain", "left")


# --- traffic report fragments -----------------------------------------------------------------


def stitch_reports(frames: list[DataFrame]) -> DataFrame:
    """Full outer natural join of report fragments on their shared columns; null keys match."""
    out = frames[0]
    for f in frames[1:]:
        left, right = out.alias("_l"), f.alias("_r")
        shared = [c for c in out.columns if c in f.columns]
        cond = None
        for c in shared:
            eq = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
            cond = eq if cond is None else cond & eq
        if cond is None:
            raise ValueError("report fragments share no column to join on")
        joined = left.join(right, cond, "full")
        out = joined.select(
            *[F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c) for c in shared],
            *[F.col(f"_l.{c}").alias(c) for c in out.columns if c not in shared],
            *[F.col(f"_r.{c}").alias(c) for c in f.columns if c not in shared],
        )
    return out


def traffic_fragments(events: DataFrame) -> list[DataFrame]:
    """Three fragments of a daily traffic report, as an analytics export delivers them."""
    params = url_query_params(F.col("current_url"))
    e = events.select(F.to_date("time_central").alias("day"), first_param(params, "utm_source").alias("utm_source"),
                      first_param(params, "utm_medium").alias("utm_medium"), "distinct_id", canonical_event(F.col("event")).alias("event"))
    users = e.groupBy("day", "utm_source").agg(F.count_distinct("distinct_id").alias("users"))
    views = e.filter(F.col("event") == "Page View").groupBy("day", "utm_source", "utm_medium").agg(F.count(F.lit(1)).alias("page_views"))
    quotes = e.filter(F.col("event") == "Quote Started").groupBy("day", "utm_source", "utm_medium").agg(F.count(F.lit(1)).alias("quotes_started"))
    return [users, views, quotes]


def date_dimension(start: Column, end: Column, spark: SparkSession, as_of: dt.date = AS_OF) -> DataFrame:
    """Calendar rows from ``start`` to ``end``: keys, names, Sunday weeks, month, quarter, half and year bounds."""
    days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("date"))
    d = F.col("date")
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    return days.select(
        d, F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"), week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        F.trunc(d, "month").alias("month_start"), F.last_day(d).alias("month_end"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.trunc(d, "quarter").alias("quarter_start"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("half"), F.trunc(d, "year").alias("year_start"), F.year(d).alias("year"),
        ((F.year(d) % 4 == 0) & ((F.year(d) % 100 != 0) | (F.year(d) % 400 == 0))).alias("is_leap_year"),
        F.datediff(d, F.lit(as_of)).alias("days_from_as_of"),
    )


# --- jobs over the lake tables -------------------------------------------------------------------


def run_agency_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return agency_conflicts(read_table(spark, d, "policy_jobs"))


def run_address_change_match(spark: SparkSession, d: str) -> DataFrame:
    return address_change_match(read_table(spark, d, "account_changes"), dt.date(2024, 6, 30))


def run_match_enrollments(spark: SparkSession, d: str) -> DataFrame:
    f = read_table(spark, d, "firm_records")
    return match_enrollments(f.filter(F.col("source_system") == "partner_portal"), f.filter(F.col("source_system") == "policy_admin"))


def run_email_engagement(spark: SparkSession, d: str) -> DataFrame:
    return email_engagement(read_table(spark, d, "web_events"))


def run_quote_conversion(spark: SparkSession, d: str) -> DataFrame:
    return quote_conversion(read_table(spark, d, "api_responses"), read_table(spark, d, "policy_jobs"))


def run_underwriting_report(spark: SparkSession, d: str) -> DataFrame:
    return underwriting_report(read_table(spark, d, "policy_jobs"), read_table(spark, d, "api_responses"))


def run_plan_vs_actual(spark: SparkSession, d: str) -> DataFrame:
    actuals = actuals_by_day(read_table(spark, d, "policy_jobs"), read_table(spark, d, "premium_postings"),
                              claim_measures(read_table(spark, d, "claim_lines"), read_table(spark, d, "claim_headers"))).checkpoint()
    return plan_vs_actual(actuals, prior_year_plan(actuals))


def run_channel_attribution(spark: SparkSession, d: str) -> DataFrame:
    return channel_attribution(read_table(spark, d, "policy_jobs"), read_table(spark, d, "account_changes"))


def run_loss_program_eligibility(spark: SparkSession, d: str) -> DataFrame:
    return loss_program_eligibility(read_table(spark, d, "claim_headers"), read_table(spark, d, "policy_jobs"))


def run_benefit_statement(spark: SparkSession, d: str) -> DataFrame:
    return benefit_statement(read_table(spark, d, "claim_headers"), read_table(spark, d, "claim_lines"))


def run_call_center_contacts(spark: SparkSession, d: str) -> DataFrame:
    return call_center_contacts(read_table(spark, d, "api_responses"))


def run_site_signals(spark: SparkSession, d: str) -> DataFrame:
    return site_signals(read_table(spark, d, "pages"))


def run_stitch_reports(spark: SparkSession, d: str) -> DataFrame:
    return stitch_reports(traffic_fragments(read_table(spark, d, "web_events")))


def run_date_dimension(spark: SparkSession, d: str) -> DataFrame:
    span = read_table(spark, d, "policy_jobs").agg(F.min(F.to_date("period_eff_date")), F.max(F.to_date("period_end_date"))).first()
    return date_dimension(F.lit(span[0]), F.lit(span[1]), spark)


# --- ad reports and loyalty points ----------------------------------------------------------------

#: An ad size token such as 300x250 inside placement and creative names.
SIZE_TOKEN = r"(\d{2,4}x\d{2,4})"


def split_around_size(col: Column, name: str) -> list[Column]:
    """``<prefix>_<WxH>_<suffix>`` to prefix, size and suffix columns (null size when absent)."""
    m = F.regexp_extract(col, rf"^(.*?)[_\- ]?{SIZE_TOKEN}[_\- ]?(.*)$", 2)
    size = F.when(m != "", m)
    prefix = F.when(size.isNotNull(), F.regexp_extract(col, rf"^(.*?)[_\- ]?{SIZE_TOKEN}", 1)).otherwise(col)
    suffix = F.when(size.isNotNull(), F.regexp_extract(col, rf"{SIZE_TOKEN}[_\- ]?(.*)$", 2))
    return [prefix.alias(f"{name}_prefix"), size.alias(f"{name}_size"), suffix.alias(f"{name}_suffix")]


def ad_funnel(report: DataFrame, keys: Sequence[str], conversion_cols: Sequence[str]) -> DataFrame:
    """Split placement and creative names around the size token and turn conversion columns into rows."""
    split = report.select(*keys, *split_around_size(F.col("placement_name"), "placement"),
                          *split_around_size(F.col("creative_name"), "creative"), *conversion_cols)
    ids = [c for c in split.columns if c not in conversion_cols]
    return split.unpivot(ids, list(conversion_cols), "conversion", "conversions").withColumn("conversions", F.col("conversions").cast("bigint"))


def referral_points(points: DataFrame, partners: DataFrame, prospects: DataFrame, promotions: DataFrame) -> DataFrame:
    """Loyalty point entries with their partner, prospect and promotion (left joins on the keys)."""
    return (
        points.join(partners, "partner_id", "left")
        .join(prospects, "prospect_id", "left")
        .join(promotions, "promotion_id", "left")
    )
