"""Account change log: landing, current tables, merges, deltas, feeds and cleansing.

``account_changes`` is the change-tracking pull of the account source table: one
row per change with its sequence (``ct_id``), operation (I, U, D) and pull day.
Overlapping pulls land some changes twice and some late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.functions.cleanse import age_in_years, null_sentinels, parse_date_text, region_code
from lapidary.operators.changes import change_feed, current_version, delta_feed, extract_as_of, incremental_read, latest_change, merge_changes
from lapidary.operators.relational import drop_copies, newest_value
from lapidary.plans.policy import newest_snapshot
from lapidary.session import work_dir
from lapidary.sources.store import VersionedTable, write_day_partitions, write_manifest
from lapidary.sources.tables import read_table
from lapidary.functions.cleanse import zip5_prefix
from lapidary.functions.keys import content_key
from lapidary.plans.responses import crm_pages_to_contacts

KEY, SEQ, DAY, OP = "account_id", "ct_id", "load_date", "sys_change_operation"

ALL_COLUMNS = [
    "ct_id", "account_id", "sys_change_operation", "load_date", "account_number", "first_name", "last_name", "email",
    "phone_home", "phone_work", "phone_cell", "preferred_phone_type", "address_line1", "address_line2", "city", "state",
    "postal_code", "birth_date_text", "updated_ts",
]
SHORT_COLUMNS = ["account_id", "ct_id", "sys_change_operation", "load_date", "email", "updated_ts"]
MERGE_COLUMNS = ["account_id", "ct_id", "sys_change_operation", "load_date", "account_number", "email", "city", "state", "postal_code", "updated_ts"]
EXTRACT_COLUMNS = ["account_id", "account_number", "first_name", "last_name", "email", "city", "state", "postal_code"]

INGEST_AS_OF = dt.date(2024, 12, 31)
PAST_AS_OF = dt.date(2023, 12, 31)
DELTA_DAY = dt.date(2024, 6, 30)
FEED_AS_OF = dt.date(2024, 12, 31)


def _changes(spark, d):
    return read_table(spark, d, "account_changes")


# --- landing and current tables -----------------------------------------------


def land_pulls(spark: SparkSession, changes: DataFrame, target: str, manifest: str) -> DataFrame:
    """Write each pull as its own day partition and record the row count per pull."""
    write_day_partitions(changes, target, DAY)
    counts = changes.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count")).withColumn("recorded_at", F.current_timestamp())
    return write_manifest(spark, counts, manifest)


def account_change_ingest(spark: SparkSession, changes: DataFrame, as_of: dt.date, root: str) -> DataFrame:
    """Land the pulls by day, then publish the current table as of ``as_of`` (ever-deleted keys removed).

    The current table is computed from the same pull rows that were just landed,
    so publishing does not list every landed day again.
    """
    landed_path = f"{root}/landed"
    land_pulls(spark, changes, landed_path, f"{root}/manifest")
    current = current_version(changes, KEY, DAY, as_of, deletes="ever").select(*ALL_COLUMNS)
    table = VersionedTable(spark, f"{root}/current")
    table.commit(current)
    return table.read().select(*ALL_COLUMNS)


def run_account_change_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_change_ingest(spark, _changes(spark, tables_dir), INGEST_AS_OF, work_dir(spark, "account_change_ingest"))


def run_current_accounts_latest_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_version(_changes(spark, tables_dir), KEY, DAY, PAST_AS_OF, deletes="latest").select(*SHORT_COLUMNS)


def account_merge_sync(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Merge the change pulls into the account lookup table, one pull day per merge.

    The stored table keeps tombstones; each merge writes a new version and then
    switches to it. Readers see only present keys.
    """
    table = VersionedTable(spark, root)
    cols = MERGE_COLUMNS
    batch = drop_copies(changes, [SEQ, DAY]).select(*cols)
    current = table.read()
    merged = latest_change(batch, KEY, SEQ, cols) if current is None else merge_changes(current, batch, KEY, SEQ, cols)
    table.commit(merged.select(*cols))
    return table.read()


def present_accounts(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col(OP) != "D").select("account_id", "ct_id", "account_number", "email", "city", "state", "postal_code", "updated_ts")


def run_account_merge_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return present_accounts(account_merge_sync(spark, _changes(spark, tables_dir), work_dir(spark, "account_merge_sync")))


def customer_delta_feed(changes: DataFrame, day: dt.date) -> DataFrame:
    today = extract_as_of(changes, KEY, SEQ, DAY, day, EXTRACT_COLUMNS)
    yesterday = extract_as_of(changes, KEY, SEQ, DAY, day - dt.timedelta(days=1), EXTRACT_COLUMNS)
    return delta_feed(today, yesterday)


def run_customer_delta_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_delta_feed(_changes(spark, tables_dir), DELTA_DAY)


def run_incremental_change_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _changes(spark, tables_dir)
    target = source.filter(F.col(DAY) <= F.lit(dt.date(2024, 6, 30)))
    return incremental_read(source, DAY, newest_value(target, DAY), dt.date(2024, 9, 30)).select(
        "ct_id", "account_id", "sys_change_operation", "load_date", "email", "updated_ts"
    )


def modified_window_read(changes: DataFrame, jobs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Accounts modified in [start, end) and the policy jobs of those accounts."""
    parents = changes.filter((F.col(OP) != "D") & (F.col("updated_ts") >= F.lit(start)) & (F.col("updated_ts") < F.lit(end)))
    per_account = parents.groupBy("account_number").agg(F.count(F.lit(1)).alias("n_parent_changes"))
    children = drop_copies(newest_snapshot(jobs), ["bq_load_date", "job_id"])
    return children.join(per_account, "account_number", "inner").select("account_number", "job_id", "policy_number", "tran_type", "n_parent_changes")


def run_modified_window_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modified_window_read(
        _changes(spark, tables_dir), read_table(spark, tables_dir, "policy_jobs"), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    )


def change_feed_join(changes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    window = changes.filter((F.col(DAY) >= F.lit(start)) & (F.col(DAY) <= F.lit(end)))
    live = changes.filter((F.col(DAY) <= F.lit(end)) & (F.col(OP) != "D"))
    base = latest_change(live, KEY, SEQ, ["account_number", "email", "updated_ts"])
    return change_feed(base, window, KEY)


def run_change_feed_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_feed_join(_changes(spark, tables_dir), dt.date(2024, 1, 1), dt.date(2024, 1, 31)).select(
        "account_id", "sys_change_operation", "account_number", "email", "updated_ts"
    )


# --- customer feed ---------------------------------------------------------------


def contact_fields(df: DataFrame) -> DataFrame:
    """Preferred phone (else work, home, cell), cleaned email and split postal code."""
    pref = F.lower(F.col("preferred_phone_type"))
    preferred = F.when(pref == "home", F.col("phone_home")).when(pref == "work", F.col("phone_work")).when(pref == "mobile", F.col("phone_cell"))
    email = F.lower(F.trim(F.col("email")))
    pc = F.col("postal_code")
    return df.select(
        "account_id",
        "account_number",
        F.coalesce(preferred, F.col("phone_work"), F.col("phone_home"), F.col("phone_cell")).alias("phone"),
        F.when(email != "", email).alias("email"),
        F.substring(pc, 1, 5).alias("zip5"),
        F.when(F.substring(pc, 6, 1) == "-", F.substring(pc, 7, 4)).alias("zip4"),
    )


def customer_feed_export(spark: SparkSession, changes: DataFrame, as_of: dt.date, root: str) -> DataFrame:
    """Write the dated customer CSV and a manifest; fail when delivered != expected rows."""
    cols = ["account_number", "phone_home", "phone_work", "phone_cell", "preferred_phone_type", "email", "postal_code"]
    customers = contact_fields(extract_as_of(changes, KEY, SEQ, DAY, as_of, cols))
    path = f"{root}/customers_{as_of:%Y%m%d}.csv"
    customers.write.mode("errorifexists").option("header", True).csv(path)
    delivered = spark.read.option("header", True).csv(path).count()
    expected = customers.count()
    manifest = spark.createDataFrame([(f"customers_{as_of:%Y%m%d}", as_of, delivered, expected)], "feed string, as_of date, delivered long, expected long")
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    if delivered != expected:
        raise RuntimeError(f"customer feed delivered {delivered} rows, expected {expected}")
    schema = "account_id bigint, account_number string, phone string, email string, zip5 string, zip4 string"
    return spark.read.schema(schema).option("header", True).csv(path)


def run_customer_feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_feed_export(spark, _changes(spark, tables_dir), FEED_AS_OF, work_dir(spark, "customer_feed_export"))


# --- cleansing views ---------------------------------------------------------------


def run_null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _changes(spark, tables_dir)
    return c.select("ct_id", "load_date", *[null_sentinels(F.col(x)).alias(x) for x in ["email", "birth_date_text", "preferred_phone_type"]])


def run_standardize_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changes(spark, tables_dir).select("ct_id", "load_date", region_code(F.col("state")).alias("state_code"))


def run_parse_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _changes(spark, tables_dir).withColumn("birth_date", parse_date_text(F.col("birth_date_text")))
    return c.select("ct_id", "load_date", "birth_date", age_in_years(F.col("birth_date"), F.col("updated_ts")).alias("age_years"))


# --- party dimension ------------------------------------------------------------------

PARTY_COLUMNS = ["source_system", "source_key", "role", "full_name", "email", "phone_digits", "address_line1", "city", "state_code", "zip5"]


def _party(df: DataFrame, source: str, key, role, name, email, phone, address, city, state, postal) -> DataFrame:
    def text(c):
        return c if not isinstance(c, str) else F.col(c)

    mail = F.lower(F.trim(null_sentinels(text(email))))
    digits = F.regexp_replace(text(phone), r"[^0-9]", "")
    return df.select(
        F.lit(source).alias("source_system"), text(key).cast("string").alias("source_key"), text(role).alias("role"),
        F.trim(text(name)).alias("full_name"), F.when(mail.contains("@"), mail).alias("email"),
        F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)).alias("phone_digits"),
        text(address).alias("address_line1"), text(city).alias("city"), region_code(text(state)).alias("state_code"),
        zip5_prefix(text(postal)).alias("zip5"),
    )


def party_dimension(changes: DataFrame, claims: DataFrame, responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Accounts, CRM contacts, claim contacts and agencies conformed into one party table.

    Each row keeps its source and key; ``party_key`` links the same person across
    sources by cleaned email, else the last ten phone digits, else name and ZIP.
    """
    null = F.lit(None).cast("string")
    acct_cols = ["account_number", "first_name", "last_name", "email", "phone_home", "phone_work", "phone_cell", "address_line1", "city", "state", "postal_code"]
    acct = extract_as_of(changes, KEY, SEQ, DAY, dt.date.max, acct_cols)
    accounts = _party(acct, "accounts", "account_number", F.lit("account holder"), F.concat_ws(" ", "first_name", "last_name"), "email",
                      F.coalesce("phone_cell", "phone_home", "phone_work"), "address_line1", "city", "state", "postal_code")
    crm = crm_pages_to_contacts(responses)
    contacts = _party(crm, "crm", "contact_id", F.coalesce(F.col("lifecyclestage"), F.lit("contact")), "firstname", "email", null, null, null, null, null)
    cc = claims.select("claim_number", F.posexplode("contacts").alias("pos", "c"))
    claim_parties = _party(cc, "claims", F.concat_ws(":", "claim_number", F.col("pos").cast("string")), F.lower(F.trim(F.col("c.role"))),
                           F.col("c.name"), F.col("c.email"), F.col("c.phone"), null, null, null, null)
    agencies = _party(jobs.filter(F.col("agency_code").isNotNull()).select("agency_code").distinct(), "agencies", "agency_code",
                      F.lit("agency"), "agency_code", null, null, null, null, null, null)
    parties = accounts.unionByName(contacts).unionByName(claim_parties).unionByName(agencies)
    link = F.coalesce(F.col("email"), F.col("phone_digits"), F.when(F.col("full_name").isNotNull(), F.concat_ws("|", F.lower("full_name"), F.col("zip5"))))
    return parties.withColumn("party_key", content_key(link)).select(*PARTY_COLUMNS, "party_key")


def run_party_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_dimension(_changes(spark, tables_dir), read_table(spark, tables_dir, "claim_headers"),
                           read_table(spark, tables_dir, "api_responses"), read_table(spark, tables_dir, "policy_jobs"))
