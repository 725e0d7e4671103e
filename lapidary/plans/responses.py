"""Landed API documents: validation and quarantine, repair, and document-to-table jobs.

``api_responses`` holds one landed page per row. Bodies are parsed with explicit
schemas (no per-row inference); validity is checked strictly, so single-quoted
Python literals and truncated pages are caught and quarantined.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.functions.cleanse import normalize_column_name
from lapidary.functions.json import is_json_object, repair_python_literal
from lapidary.operators.nested import flatten_struct
from lapidary.session import work_dir
from lapidary.sources.store import path_exists, write_day_partitions, write_manifest
from lapidary.sources.tables import read_table

#: Share of bad bodies above which a load fails without writing.
MAX_BAD_FRACTION = 0.10

#: Rating inputs kept as columns, with their column names.
RATING_INPUTS = {
    "BasePremium": "base_premium", "TerritoryFactor": "territory_factor", "ItemClassFactor": "item_class_factor",
    "DeductibleFactor": "deductible_factor", "AlarmCredit": "alarm_credit", "SafeCredit": "safe_credit",
}

APPRAISAL_SCHEMA = "_id string, appraisal struct<items: array<struct<item_no: bigint, stones: array<struct<kind: string, carat: double>>>>>"
RATING_SCHEMA = "quote_number string, items array<struct<item_number: bigint, inputs: array<struct<name: string, value: string>>>>"
PLACE_SCHEMA = (
    "place_id string, name string, "
    "address_components array<struct<types: array<string>, long_name: string, short_name: string>>, "
    "opening_hours struct<periods: array<struct<day: bigint, open: string, close: string>>>, "
    "formatted_phone_number string, geometry struct<location: struct<lat: double, lng: double>>, rating double, website string"
)


def _responses(spark, d):
    return read_table(spark, d, "api_responses")


def utc_date(col):
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def classify_bodies(responses: DataFrame) -> DataFrame:
    return responses.withColumn("is_corrupt", ~is_json_object(F.col("body"))).withColumn("landed_date", utc_date(F.col("landed_ts")))


LOAD_COLUMNS = ["response_id", "source", "page_number", "landed_date", "is_corrupt", "body_chars"]


def landed_response_load(spark: SparkSession, responses: DataFrame, root: str, max_bad: float = MAX_BAD_FRACTION) -> DataFrame:
    """Validate, quarantine bad bodies unchanged, and write good rows by landed day.

    Fails before writing anything when the bad share exceeds ``max_bad``.
    """
    c = classify_bodies(responses).withColumn("body_chars", F.length("body").cast("bigint"))
    c = c.checkpoint()
    total, bad = c.agg(F.count(F.lit(1)), F.count_if("is_corrupt")).first()
    if total and bad / total > max_bad:
        raise RuntimeError(f"{bad} of {total} landed bodies are not valid JSON objects (budget {max_bad:.0%})")
    good_path, quarantine_path = f"{root}/loaded", f"{root}/quarantine"
    good_rows = c.filter(~F.col("is_corrupt")).drop("is_corrupt")
    if total - bad:
        write_day_partitions(good_rows, good_path, "landed_date")
    c.filter("is_corrupt").select("response_id", "source", "page_number", "landed_ts", "landed_date", "body", "body_chars").write.mode(
        "append"
    ).parquet(quarantine_path)
    counts = spark.createDataFrame([(total - bad, bad)], "loaded long, quarantined long").withColumn("recorded_at", F.current_timestamp())
    write_manifest(spark, counts, f"{root}/manifest")
    q = spark.read.parquet(quarantine_path).select("response_id", "source", "page_number", "landed_date", F.lit(True).alias("is_corrupt"), "body_chars")
    if not path_exists(spark, good_path):
        return q
    good = spark.read.parquet(good_path).select("response_id", "source", "page_number", "landed_date", F.lit(False).alias("is_corrupt"), "body_chars")
    return good.unionByName(q)


def repair_place_json(responses: DataFrame) -> DataFrame:
    p = responses.filter(F.col("source") == "places").withColumn("valid_before", is_json_object(F.col("body")))
    fixed = F.when(F.col("valid_before"), F.col("body")).otherwise(repair_python_literal(F.col("body")))
    p = p.withColumn("_fixed", fixed).withColumn("valid_after", F.when(F.col("valid_before"), True).otherwise(is_json_object(F.col("_fixed"))))
    return p.select("response_id", "valid_before", "valid_after",
                    F.when(F.col("valid_after"), F.get_json_object("_fixed", "$.place_id")).alias("place_id"))


def valid_documents(responses: DataFrame, source: str) -> DataFrame:
    """Responses of one source whose body is one valid JSON object."""
    return responses.filter(F.col("source") == source).filter(is_json_object(F.col("body")))


def explode_appraisal_stones(responses: DataFrame) -> DataFrame:
    """One row per stone, each carrying its own item (not the last item of the document)."""
    d = valid_documents(responses, "appraisal").select("response_id", F.from_json("body", APPRAISAL_SCHEMA).alias("d"))
    items = d.select("response_id", F.col("d._id").alias("doc_id"), F.posexplode("d.appraisal.items").alias("item_position", "item"))
    stones = items.select("response_id", "doc_id", "item_position", F.col("item.item_no").alias("item_no"),
                          F.posexplode("item.stones").alias("stone_position", "stone"))
    return stones.select("response_id", "doc_id", F.col("item_position").cast("int"), F.col("stone_position").cast("int"), "item_no",
                         F.col("stone.kind").alias("kind"), F.col("stone.carat").alias("carat"))


def crm_pages_to_contacts(responses: DataFrame) -> DataFrame:
    pages = valid_documents(responses, "crm_contacts").select(
        "response_id",
        F.from_json(F.get_json_object("body", "$.results"), "array<string>").alias("results"),
        F.get_json_object("body", "$.paging.next").isNotNull().alias("has_next_page"),
    )
    recs = pages.select("response_id", "has_next_page", F.posexplode("results").alias("position", "r"))
    return recs.select(
        "response_id", F.col("position").cast("int"),
        F.get_json_object("r", "$.id").alias("contact_id"),
        F.get_json_object("r", "$.properties.email").alias("email"),
        F.get_json_object("r", "$.properties.firstname").alias("firstname"),
        F.get_json_object("r", "$.properties.lifecyclestage").alias("lifecyclestage"),
        "has_next_page",
    )


def rating_attributes_to_columns(responses: DataFrame) -> DataFrame:
    """Name/value input arrays to one numeric column per known input (first occurrence wins)."""
    d = valid_documents(responses, "rating").select("response_id", F.from_json("body", RATING_SCHEMA).alias("d"))
    items = d.select("response_id", F.col("d.quote_number").alias("quote_number"), F.explode("d.items").alias("item"))

    def first_value(name: str):
        hit = F.try_element_at(F.filter("item.inputs", lambda kv: kv["name"] == name), F.lit(1))
        return F.trim(hit["value"]).try_cast("double")

    return items.select("response_id", "quote_number", F.col("item.item_number").alias("item_number"),
                        *[first_value(k).alias(v) for k, v in RATING_INPUTS.items()])


def repaired_places(responses: DataFrame) -> DataFrame:
    """Place documents with Python literals repaired; invalid ones skipped."""
    text = F.when(is_json_object(F.col("body")), F.col("body")).otherwise(repair_python_literal(F.col("body")))
    return responses.filter(F.col("source") == "places").withColumn("body", text).filter(is_json_object(F.col("body")))


def parsed_places(responses: DataFrame) -> DataFrame:
    return repaired_places(responses).select("response_id", "landed_ts", F.from_json("body", PLACE_SCHEMA).alias("d"))


def place_attributes(responses: DataFrame) -> DataFrame:
    return named_places(responses).drop("name")


def named_places(responses: DataFrame) -> DataFrame:
    """The attributes and the name of each place, from its newest document."""
    d = parsed_places(responses)

    def component(kind: str, field: str = "long_name"):
        hit = F.try_element_at(F.filter("d.address_components", lambda c: F.array_contains(c["types"], kind)), F.lit(1))
        return hit[field]

    cols = {
        "street_number": component("street_number"), "route": component("route"), "locality": component("locality"),
        "state": component("administrative_area_level_1", "short_name"), "postal_code": component("postal_code"),
        "phone_digits": F.regexp_replace(F.col("d.formatted_phone_number"), r"[^0-9]", ""),
        "lat": F.col("d.geometry.location.lat"), "lng": F.col("d.geometry.location.lng"), "rating": F.col("d.rating"),
        "open_days": F.size(F.col("d.opening_hours.periods")).cast("int"),
    }
    flat = d.select(F.col("d.place_id").alias("place_id"), F.col("d.name").alias("name"), "response_id", "landed_ts", *[v.alias(k) for k, v in cols.items()])
    flat = flat.withColumn("open_days", F.when(F.col("open_days") >= 0, F.col("open_days")))
    nulls = sum(F.col(k).isNull().cast("int") for k in cols)
    order = F.struct(F.col("landed_ts"), (-nulls).alias("_fewer_nulls"), F.col("response_id"))
    keep = ["response_id", *cols.keys(), "name"]
    best = flat.filter(F.col("place_id").isNotNull()).groupBy("place_id").agg(F.max_by(F.struct(*keep), order).alias("_b"))
    return best.select("place_id", *[F.col(f"_b.{c}").alias(c) for c in keep])


def flatten_responses(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Flatten the documents of all sources to ``a_b_c`` columns, array members as ``a_0_b``.

    Each source has its own schema, inferred over all its valid documents with one
    aggregate (``schema_of_variant_agg``); the widest array sets the member count.
    Columns that a source lacks are null; those of differing types become strings.
    """
    valid = responses.filter((F.col("source").isNull() | (F.col("source") != "places")) & is_json_object(F.col("body")))
    valid = valid.unionByName(repaired_places(responses))
    flat = []
    for source, schema in valid.groupBy("source").agg(F.schema_of_variant_agg(F.parse_json("body"))).orderBy("source").collect():
        docs = valid.filter(F.col("source").eqNullSafe(F.lit(source)))
        parsed = docs.select("response_id", F.from_json("body", _variant_schema_to_ddl(schema)).alias("doc"))
        flat.append(flatten_struct(parsed, "doc", ["response_id"]))
    if not flat:
        return valid.select("response_id")
    types: dict[str, set[str]] = {}
    for name, kind in (column for df in flat for column in df.dtypes):
        types.setdefault(name, set()).add(kind)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    same = [df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in mixed}) for df in flat]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same)


def _variant_schema_to_ddl(s: str) -> str:
    """Variant schema text (``OBJECT<a: BIGINT, b: ARRAY<...>>``) to a Spark DDL struct body."""
    out = s.replace("OBJECT<", "STRUCT<").replace("VARIANT", "STRING").replace("VOID", "STRING")
    return re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", out)


@F.pandas_udf(T.StringType())
def _clean_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_column_name)


def normalize_column_names(responses: DataFrame) -> DataFrame:
    """Per source, the landed top-level JSON keys and their cleaned column names (collisions numbered)."""
    keys = (
        responses.filter(is_json_object(F.col("body")))
        .select("source", F.explode(F.json_object_keys("body")).alias("raw_name"))
        .distinct()
    )
    k = keys.withColumn("_base", _clean_names(F.col("raw_name")))
    w = Window.partitionBy("source", "_base").orderBy("raw_name")
    k = k.withColumns({"_n": F.row_number().over(w) - 1, "_taken": F.collect_set("_base").over(Window.partitionBy("source"))})
    # the n-th repeat gets the n-th number that makes no other key's name
    numbered = F.transform(F.sequence(F.lit(1), F.col("_n") + F.size("_taken")), lambda i: F.concat_ws("_", F.col("_base"), i.cast("string")))
    free = F.filter(numbered, lambda name: ~F.array_contains("_taken", name))
    return k.select("source", "raw_name", F.when(F.col("_n") == 0, F.col("_base")).otherwise(F.get(free, F.col("_n") - 1)).alias("column_name"))


# --- jobs over the lake tables -------------------------------------------------


def run_landed_response_load(spark: SparkSession, d: str) -> DataFrame:
    return landed_response_load(spark, _responses(spark, d), work_dir(spark, "landed_response_load"))


def run_repair_place_json(spark: SparkSession, d: str) -> DataFrame:
    return repair_place_json(_responses(spark, d))


def run_explode_appraisal_stones(spark: SparkSession, d: str) -> DataFrame:
    return explode_appraisal_stones(_responses(spark, d))


def run_crm_pages_to_contacts(spark: SparkSession, d: str) -> DataFrame:
    return crm_pages_to_contacts(_responses(spark, d))


def run_rating_attributes_to_columns(spark: SparkSession, d: str) -> DataFrame:
    return rating_attributes_to_columns(_responses(spark, d))


def run_place_attributes(spark: SparkSession, d: str) -> DataFrame:
    return place_attributes(_responses(spark, d))


def run_flatten_responses(spark: SparkSession, d: str) -> DataFrame:
    return flatten_responses(spark, _responses(spark, d))


def run_normalize_column_names(spark: SparkSession, d: str) -> DataFrame:
    return normalize_column_names(_responses(spark, d))
