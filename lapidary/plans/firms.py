"""Business identity resolution: cleaning, fuzzy matching, keys, clusters and products.

``firm_records`` holds store records from several systems (CRM, policy admin,
trade association, directory, partner portal). Candidate pairs are always formed
by an equi-join on a blocking key (postal code, or name initial and state); the
fuzzy scores then run in Arrow batches on the candidate pairs only. Shortlists of names are
found without scoring every pair of a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions.cleanse import REGION_CODES, pad_left, strip_float_suffix, zip4, zip5, zip5_prefix
from lapidary.functions.keys import content_key
from lapidary.functions.similarity import fuzzy_ratio, fuzzy_scores, prepare, similar_names
from lapidary.operators.graph import components_by_shared_values
from lapidary.operators.relational import top_by_struct
from lapidary.plans.responses import named_places
from lapidary.sources.tables import read_table

#: Words dropped from business names before matching: articles, legal suffixes and trade words.
NAME_STOP_WORDS = ["the", "and", "inc", "llc", "co", "corp", "ltd", "jewelers", "jewellers", "jewelry", "fine",
                   "diamonds", "gallery", "gold", "silver", "watch"]

#: Address tokens from which the unit part starts.
UNIT_MARKERS = ["suite", "ste", "unit", "apt"]

#: Source systems in crosswalk precedence order.
SOURCE_ORDER = ["crm", "policy_admin", "trade_assoc", "directory", "partner_portal"]

#: Jewelry-store industry codes: SIC prefix and NAICS code.
JEWELRY_SIC_PREFIX = "005944"
JEWELRY_NAICS = "448310"


#: Different names of members and of customers that are compared at a time.
MEMBER_NAMES, CUSTOMER_NAMES = 250, 4_000


def _firms(spark, d):
    return read_table(spark, d, "firm_records")


def clean_name(col: Column) -> Column:
    tokens = F.split(prepare(col), " ")
    kept = F.filter(tokens, lambda t: (t != "") & ~t.isin(*NAME_STOP_WORDS))
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def clean_address(col: Column) -> Column:
    """The street part: cut at ``#``, punctuation removed, then cut at the unit, so spelling of the unit doesn't matter."""
    plain = prepare(F.regexp_replace(col, r"#.*$", ""))
    s = F.trim(F.regexp_replace(plain, r"(^|\s)(?:" + "|".join(UNIT_MARKERS) + r")(\s.*)?$", ""))
    return F.when(s != "", s)


def state_code(col: Column) -> Column:
    names = F.create_map(*[F.lit(x) for name, code in REGION_CODES.items() for x in (name.lower(), code)])
    s = F.trim(col)
    return F.upper(F.coalesce(F.try_element_at(names, F.lower(s)), s))


def clean_business_names(firms: DataFrame) -> DataFrame:
    return firms.select("record_id", clean_name(F.col("business_name")).alias("clean_name"), clean_address(F.col("address_line1")).alias("clean_address"))


def _scored_pairs(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Equi-join candidates on the blocking key and score names and addresses."""
    pairs = a.join(b, on, "inner")
    return pairs.withColumn("_ns", fuzzy_scores(F.col("a_name"), F.col("b_name"))).withColumn(
        "_as", fuzzy_scores(F.col("a_addr"), F.col("b_addr"))
    )


def _side(df: DataFrame, prefix: str, extra: list[Column] | None = None) -> DataFrame:
    return df.select(
        F.col("record_id").alias(f"{prefix}_id"),
        prepare(F.col("business_name")).alias(f"{prefix}_name"),
        prepare(F.col("address_line1")).alias(f"{prefix}_addr"),
        *(extra or []),
    )


def name_similarity_scores(firms: DataFrame) -> DataFrame:
    f = firms.withColumn("zip5", zip5_prefix(F.col("postal_code"))).filter(F.col("zip5").isNotNull())
    a = _side(f, "a", [F.col("zip5")])
    b = _side(f, "b", [F.col("zip5")])
    pairs = a.join(b, "zip5").filter(F.col("a_id") < F.col("b_id"))
    scored = pairs.withColumn("_ns", fuzzy_scores(F.col("a_name"), F.col("b_name"))).withColumn("_as", fuzzy_scores(F.col("a_addr"), F.col("b_addr")))
    return scored.select(
        F.col("a_id").alias("record_id_a"), F.col("b_id").alias("record_id_b"),
        F.col("_ns.ratio").alias("name_ratio"), F.col("_ns.partial").alias("name_partial"),
        F.col("_ns.token_sort").alias("name_token_sort"), F.col("_ns.token_set").alias("name_token_set"),
        F.col("_as.ratio").alias("address_ratio"),
    )


def match_directory(firms: DataFrame) -> DataFrame:
    """Best directory entry per record within the same ZIP by name and address thresholds."""
    f = firms.withColumn("zip5", zip5_prefix(F.col("postal_code"))).filter(F.col("zip5").isNotNull())
    recs = _side(f.filter(F.col("source_system") != "directory"), "a", [
        F.col("zip5"),
        ((F.col("reliability") > 90) | ~F.coalesce(F.col("business_name").rlike(r"\p{L}"), F.lit(False))).alias("skip_name"),
    ])
    dirs = _side(f.filter(F.col("source_system") == "directory"), "b", [F.col("zip5")])
    s = _scored_pairs(recs, dirs, ["zip5"])
    name_ok = (F.col("_ns.ratio") >= 70) | (F.col("_ns.partial") >= 75) | (F.col("_ns.token_set") >= 58)
    addr_ok = (F.col("_as.ratio") >= 70) | (F.col("_as.token_set") >= 80)
    m = s.filter(addr_ok & (F.col("skip_name") | name_ok))
    w = Window.partitionBy("a_id").orderBy(F.col("_ns.token_set").desc(), F.col("_as.ratio").desc(), F.col("b_id").asc())
    return m.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select(
        F.col("a_id").alias("record_id"), F.col("b_id").alias("directory_record_id"),
        F.col("_ns.token_set").alias("name_token_set"), F.col("_as.ratio").alias("address_ratio"),
    )


def match_places(firms: DataFrame, places: DataFrame) -> DataFrame:
    """Best place document per record, by the rules for directory entries."""
    entries = places.select(
        F.col("response_id").alias("record_id"), F.lit("directory").alias("source_system"), F.col("name").alias("business_name"),
        F.concat_ws(" ", "street_number", "route").alias("address_line1"), "postal_code",
    )
    found = match_directory(firms.filter(F.col("source_system") != "directory").unionByName(entries, allowMissingColumns=True))
    return found.join(places.select(F.col("response_id").alias("directory_record_id"), "place_id"), "directory_record_id").select("record_id", "place_id")


def _packs(names: DataFrame, name: str, size: int) -> DataFrame:
    """Names of each block in lists of about ``size``, so that a block of any size is spread over many tasks."""
    packs = names.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / size).alias("_packs"))
    return names.join(packs, "block").groupBy("block", F.pmod(F.xxhash64(name), "_packs").alias(f"{name}_pack"))


def best_fuzzy_match(firms: DataFrame, threshold: float = 80.0, shortlist: int = 10) -> DataFrame:
    """Trade-association members to CRM customers: shortlist in block, weighted score, best over threshold.

    The shortlist depends on names alone, so it is made once for each different name of a member. Of customers
    with the same name only the first ones can be on it.
    """
    block = F.concat(F.substring(prepare(F.col("business_name")), 1, 1), F.lit("|"), state_code(F.col("state"))).alias("block")
    members = _side(firms.filter(F.col("source_system") == "trade_assoc"), "a", [block]).filter("block is not null")
    customers = _side(firms.filter(F.col("source_system") == "crm"), "b", [block]).filter("block is not null")
    of_name = Window.partitionBy("block", "b_name").orderBy("b_id")
    customers = customers.withColumn("_n", F.row_number().over(of_name)).filter(F.col("_n") <= shortlist)

    asked = _packs(members.select("block", "a_name").distinct(), "a_name", MEMBER_NAMES).agg(F.collect_list("a_name").alias("names"))
    known = _packs(customers.filter("_n = 1"), "b_name", CUSTOMER_NAMES).agg(F.collect_list(F.struct("b_name", "b_id")).alias("_known"))
    packs = asked.join(known, "block").repartition(4 * firms.sparkSession.sparkContext.defaultParallelism, "block", "a_name_pack", "b_name_pack")
    near = packs.select("block", "names", "_known.b_name", "_known.b_id").mapInArrow(
        lambda batches: similar_names(batches, shortlist), "block string, a_name string, b_name string, token_set int, partial int"
    )
    by_set = Window.partitionBy("block", "a_name").orderBy(F.col("token_set").desc(), F.col("b_id"))
    by_partial = Window.partitionBy("block", "a_name").orderBy(F.col("partial").desc(), F.col("b_id"))
    short = near.join(customers, ["block", "b_name"]).withColumns({"_r1": F.row_number().over(by_set), "_r2": F.row_number().over(by_partial)})
    short = short.filter((F.col("_r1") <= shortlist) | (F.col("_r2") <= shortlist))
    # Score in hundredths as an exact integer: 0.4*(set+partial)/2 + 0.25*address + 0.35*100.
    hundredths = 20 * (F.col("token_set") + F.col("partial")) + 25 * fuzzy_ratio(F.col("a_addr"), F.col("b_addr")) + F.lit(3500)
    scored = members.join(short, ["block", "a_name"]).withColumn("_h", hundredths).filter(F.col("_h") > F.lit(int(threshold * 100)))
    best = scored.groupBy("a_id").agg(F.max(F.struct("_h", (-F.col("b_id")).alias("_first"))).alias("_best"))
    return best.select(
        F.col("a_id").alias("member_record_id"), (-F.col("_best._first")).alias("customer_record_id"), (F.col("_best._h") / F.lit(100.0)).alias("score")
    )


def market_penetration(firms: DataFrame, matches: DataFrame) -> DataFrame:
    members = firms.filter(F.col("source_system") == "trade_assoc").select("record_id", state_code(F.col("state")).alias("state_code"))
    matched = matches.select(F.col("member_record_id").alias("record_id"), F.lit(1).alias("_m"))
    j = members.join(matched, "record_id", "left")
    return j.groupBy("state_code").agg(F.count(F.lit(1)).alias("members"), F.count("_m").alias("matched")).withColumn(
        "penetration", F.col("matched") / F.col("members")
    )


def assign_entity_keys(firms: DataFrame) -> DataFrame:
    ext = F.col("external_place_id")
    has_ext = ext.isNotNull() & (F.trim(ext) != "")
    by_ext = F.base64(F.unhex(F.sha2(ext, 256)))
    by_content = content_key(clean_name(F.col("business_name")), clean_address(F.col("address_line1")), zip5_prefix(F.col("postal_code")))
    return firms.select(
        "record_id",
        F.when(has_ext, by_ext).otherwise(by_content).alias("place_key"),
        F.when(has_ext, "external").otherwise("content").alias("key_source"),
    )


def phone_key(col: Column) -> Column:
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def firm_entity_clusters(firms: DataFrame) -> DataFrame:
    ext = F.col("external_place_id")
    nodes = firms.select(
        "record_id",
        F.when(ext.isNotNull() & (F.trim(ext) != ""), ext).alias("_ext"),
        phone_key(F.col("phone")).alias("_phone"),
    )
    comp = components_by_shared_values(nodes, "record_id", ["_ext", "_phone"])
    return comp.select("record_id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def master_crosswalk(firms: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    f = firms.filter(F.col("external_place_id").isNotNull())
    latest = top_by_struct(f, ["external_place_id", "source_system"], [F.col("loaded_ts"), F.col("record_id")], ["source_key"])
    wide = latest.groupBy("external_place_id").pivot("source_system", order).agg(F.first("source_key"))
    primary = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in order])
    return wide.select("external_place_id", *[F.col(s).alias(f"{s}_key") for s in order], primary.alias("primary_source"))


def store_locator(firms: DataFrame, max_name_uses: int = 50) -> DataFrame:
    f = firms.filter(F.col("external_place_id").isNotNull())
    sic = pad_left(strip_float_suffix(F.col("sic_code")), 8)
    naics = pad_left(strip_float_suffix(F.col("naics_code")), 6)
    flags = f.groupBy("external_place_id").agg(
        F.max(F.col("source_system") == "policy_admin").alias("_insured"),
        F.max(F.coalesce(sic.startswith(JEWELRY_SIC_PREFIX), F.lit(False)) | F.coalesce(naics == JEWELRY_NAICS, F.lit(False))).alias("_coded"),
        F.max(F.coalesce(F.lower(F.col("business_name")).contains("jewel"), F.lit(False))).alias("_named"),
        F.max(F.coalesce(F.col("is_home_based"), F.lit(False))).alias("_home"),
        F.max_by(F.struct("business_name", "city", "state"), F.struct("loaded_ts", "record_id")).alias("_latest"),
    )
    kept = flags.filter((F.col("_insured") | F.col("_coded") | F.col("_named")) & ~F.col("_home")).withColumn(
        "_clean", clean_name(F.col("_latest.business_name"))
    )
    uses = kept.groupBy("_clean").agg(F.count(F.lit(1)).alias("_uses"))
    k = kept.join(uses, "_clean", "left")
    keep = F.col("_insured") | F.col("_clean").isNull() | (F.col("_uses") <= max_name_uses)
    return k.filter(keep).select("external_place_id", F.col("_latest.business_name").alias("business_name"),
                                 F.col("_latest.city").alias("city"), F.col("_latest.state").alias("state"))


def single_valued_check(firms: DataFrame) -> DataFrame:
    z = firms.filter(F.col("external_place_id").isNotNull() & F.col("postal_code").isNotNull()).select(
        "external_place_id", pad_left(F.substring(strip_float_suffix(F.col("postal_code")), 1, 5), 5).alias("zip5")
    )
    return z.groupBy("external_place_id").agg(F.count_distinct("zip5").alias("n_values")).filter(F.col("n_values") > 1)


def key_health(firms: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_ts") / F.lit(86_400_000_000)).cast("int"))
    missing = F.col("external_place_id").isNull() | (F.trim(F.col("external_place_id")) == "")
    return firms.groupBy(day.alias("load_day")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing_key_rows"))


REGISTRY_SCHEMA = "source_system string, source_key string, external_place_id string, place_key string, key_source string, resolved_at timestamp"


def resolve_entity_keys(records: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give keys to unseen records only, against a registry of resolved source keys.

    An unseen record with an external id reuses the place key already registered
    for that id, else mints one from the id; without an id it gets a content key.
    Registered records keep their key. Records whose external id changed since they
    were registered are logged. Returns (new registry, change log).
    """
    ext = F.col("external_place_id")
    has_ext = ext.isNotNull() & (F.trim(ext) != "")
    latest = top_by_struct(records, ["source_system", "source_key"], [F.col("loaded_ts"), F.col("record_id")],
                           ["external_place_id", "business_name", "address_line1", "postal_code"])
    unseen = latest.join(registry.select("source_system", "source_key"), ["source_system", "source_key"], "left_anti")
    known = registry.filter(F.col("external_place_id").isNotNull()).groupBy("external_place_id").agg(F.min("place_key").alias("_known"))
    minted = F.base64(F.unhex(F.sha2(ext, 256)))
    content = content_key(clean_name(F.col("business_name")), clean_address(F.col("address_line1")), zip5_prefix(F.col("postal_code")))
    fresh = unseen.join(known, "external_place_id", "left").select(
        "source_system", "source_key", F.when(has_ext, ext).alias("external_place_id"),
        F.when(has_ext, F.coalesce(F.col("_known"), minted)).otherwise(content).alias("place_key"),
        F.when(has_ext & F.col("_known").isNotNull(), "registry").when(has_ext, "external").otherwise("content").alias("key_source"),
        F.current_timestamp().alias("resolved_at"),
    )
    seen = latest.join(registry.select("source_system", "source_key", F.col("external_place_id").alias("_old")), ["source_system", "source_key"])
    changes = seen.filter(~F.col("_old").eqNullSafe(F.when(has_ext, ext))).select(
        "source_system", "source_key", F.col("_old").alias("old_external_place_id"), F.when(has_ext, ext).alias("new_external_place_id")
    )
    return registry.unionByName(fresh), changes


def firm_identity_crosswalk(firms: DataFrame, places: DataFrame, first_load_before=None) -> DataFrame:
    """Whole resolution run over business records and named places.

    1. stage and clean names and addresses;
    2. match non-directory records to the directory and to place documents in the same ZIP;
    3. first loop: resolve place keys for the records of the first load against an
       empty registry; second loop: resolve the records not seen before against the
       registry the first loop built (records already keyed keep their key);
    4. records keyed by content take the key of the directory entry they matched,
       when that entry has one, else that of the place they matched;
    5. business keys: connected components over shared place ids and phones;
    6. publish one row per record with its keys and whether its external id changed.
    """
    spark = firms.sparkSession
    cutoff = first_load_before if first_load_before is not None else firms.agg(F.percentile_approx("loaded_ts", 0.5)).first()[0]
    empty = spark.createDataFrame([], REGISTRY_SCHEMA)
    first_registry, _ = resolve_entity_keys(firms.filter(F.col("loaded_ts") < F.lit(cutoff)), empty)
    first_registry = first_registry.checkpoint()
    registry, changes = resolve_entity_keys(firms, first_registry)
    registry = registry.checkpoint()
    cleaned = clean_business_names(firms)
    matches = match_directory(firms)
    dir_keys = firms.select(F.col("record_id").alias("directory_record_id"), "source_system", "source_key").join(
        registry.select("source_system", "source_key", F.col("place_key").alias("_dir_key"), F.col("key_source").alias("_dir_source")),
        ["source_system", "source_key"]).filter(F.col("_dir_source") != "content").select("directory_record_id", "_dir_key")
    second = matches.join(dir_keys, "directory_record_id", "left")
    known = registry.filter(F.col("external_place_id").isNotNull()).groupBy(F.col("external_place_id").alias("place_id")).agg(F.min("place_key").alias("_known"))
    in_places = match_places(firms, places).join(known, "place_id", "left").select(
        "record_id", "place_id", F.coalesce("_known", F.base64(F.unhex(F.sha2("place_id", 256)))).alias("_place_key"))
    clusters = firm_entity_clusters(firms)
    out = (
        firms.select("record_id", "source_system", "source_key")
        .join(cleaned, "record_id", "left")
        .join(registry.select("source_system", "source_key", "place_key", "key_source"), ["source_system", "source_key"], "left")
        .join(second.select("record_id", "directory_record_id", "_dir_key"), "record_id", "left")
        .join(in_places, "record_id", "left")
        .join(clusters.select("record_id", F.col("cluster_id").alias("business_key")), "record_id", "left")
        .join(changes.select("source_system", "source_key", F.lit(True).alias("_changed")), ["source_system", "source_key"], "left")
    )
    by_content = F.col("key_source") == "content"
    relinked, placed = by_content & F.col("_dir_key").isNotNull(), by_content & F.col("_place_key").isNotNull()
    return out.select(
        "record_id", "source_system", "source_key", "clean_name", "clean_address", "directory_record_id", "place_id",
        F.when(relinked, F.col("_dir_key")).when(placed, F.col("_place_key")).otherwise(F.col("place_key")).alias("place_key"),
        F.when(relinked, "directory").when(placed, "place").otherwise(F.col("key_source")).alias("key_source"),
        "business_key", F.coalesce(F.col("_changed"), F.lit(False)).alias("external_id_changed"),
    )


# --- jobs over the lake tables -------------------------------------------------


def run_clean_business_names(spark: SparkSession, d: str) -> DataFrame:
    return clean_business_names(_firms(spark, d))


def run_name_similarity_scores(spark: SparkSession, d: str) -> DataFrame:
    return name_similarity_scores(_firms(spark, d))


def run_match_directory(spark: SparkSession, d: str) -> DataFrame:
    return match_directory(_firms(spark, d))


def run_best_fuzzy_match(spark: SparkSession, d: str) -> DataFrame:
    return best_fuzzy_match(_firms(spark, d))


def run_market_penetration(spark: SparkSession, d: str) -> DataFrame:
    f = _firms(spark, d)
    return market_penetration(f, best_fuzzy_match(f))


def run_assign_entity_keys(spark: SparkSession, d: str) -> DataFrame:
    return assign_entity_keys(_firms(spark, d))


def run_firm_entity_clusters(spark: SparkSession, d: str) -> DataFrame:
    return firm_entity_clusters(_firms(spark, d))


def run_master_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    return master_crosswalk(_firms(spark, d))


def run_store_locator(spark: SparkSession, d: str) -> DataFrame:
    return store_locator(_firms(spark, d))


def run_single_valued_check(spark: SparkSession, d: str) -> DataFrame:
    return single_valued_check(_firms(spark, d))


def run_key_health(spark: SparkSession, d: str) -> DataFrame:
    return key_health(_firms(spark, d))


def run_repair_identifiers(spark: SparkSession, d: str) -> DataFrame:
    f = _firms(spark, d)
    return f.select(
        "record_id", zip5(F.col("postal_code")).alias("zip5"), zip4(F.col("postal_code")).alias("zip4"),
        pad_left(strip_float_suffix(F.col("sic_code")), 8).alias("sic_code"),
        pad_left(strip_float_suffix(F.col("naics_code")), 6).alias("naics_code"),
    )


def run_firm_identity_crosswalk(spark: SparkSession, d: str) -> DataFrame:
    places = named_places(read_table(spark, d, "api_responses")).checkpoint()
    return firm_identity_crosswalk(_firms(spark, d), places)
