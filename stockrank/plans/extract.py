"""Selecting offers and demand for scoring.

Every job takes the Spark session and the folder holding the tables, plus
its own parameters, and returns a DataFrame (exact samples first count
their input to pick a draw threshold). Date look-backs are
calendar days in UTC measured from ``as_of`` with no upper bound, written as
timestamp bounds so the Parquet scan can skip row groups.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.functions.columns import (
    demand_index_from_json,
    demand_periods_from_json,
    first_price_from_json,
    leadtime_weeks,
    nested_demand_index,
    nested_demand_periods,
    utc_day_start,
)
from stockrank.operators.dedupe import keep_best, latest_offer_per_part, preferred_offer_per_clean_part
from stockrank.operators.features import batch_selection_features
from stockrank.operators.sampling import exact_sample, quota_sample
from stockrank.sources.sinks import read_csv, run_folder, write_csv
from stockrank.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_SEED = 42

LISTING_COLUMNS = ["pn", "pn_clean", "desc", "category", "manuf", "inventory", "leadtime", "moq", "source_type", "datasheet"]
OFFER_COLUMNS = ["pn", "pn_clean", "desc", "category", "manuf", "inventory", "leadtime_weeks", "moq", "source_type", "datasheet", "demand_all_time", "demand_index"]


def _valid_pn(allow_empty: bool = False) -> Column:
    c = F.col("pn").isNotNull()
    return c if allow_empty else c & (F.col("pn") != "")


def _since(col: str, as_of, days: int) -> Column:
    return F.col(col) >= F.lit(utc_day_start(as_of, days))


def current_demand(demand: DataFrame, created_before: dt.datetime | None = None) -> DataFrame:
    """One demand row per pn with non-negative demand: newest version wins.

    Ties go to the highest demand_all_time, then the highest demand index.
    Returns pn, demand_all_time and demand_index (first period, from JSON).
    """
    d = demand.where(F.col("pn").isNotNull() & (F.col("demand_all_time") >= 0))
    if created_before is not None:
        d = d.where(F.col("created_at") < F.lit(created_before))
    d = d.withColumn("demand_index", demand_index_from_json())
    return keep_best(
        d,
        ["pn"],
        [F.col("created_at"), F.col("demand_all_time"), F.col("demand_index"), F.col("demand_totals")],
        ["demand_all_time", "demand_index"],
    )


def in_population(as_of=DEFAULT_AS_OF) -> Column:
    """Whether an offer is valid and of the last 30 days."""
    return _valid_pn() & (F.col("inventory") >= 0) & _since("timestamp", as_of, 30)


def offers_in_population(listings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid offers of the last 30 days."""
    return listings.where(in_population(as_of))


def population_from(
    listings: DataFrame,
    demand: DataFrame,
    as_of=DEFAULT_AS_OF,
    offers_before: dt.datetime | None = None,
    created_before: dt.datetime | None = None,
) -> DataFrame:
    """The scoring population: newest valid offer of the last 30 days per pn, with demand."""
    offers = offers_in_population(listings, as_of)
    if offers_before is not None:
        offers = offers.where(F.col("timestamp") < F.lit(offers_before))
    latest = latest_offer_per_part(offers, columns=[*LISTING_COLUMNS[1:], "pricing"])
    joined = latest.join(current_demand(demand, created_before), "pn", "left")
    return joined.select(
        "pn",
        "pn_clean",
        "desc",
        "category",
        "manuf",
        "inventory",
        leadtime_weeks().alias("leadtime_weeks"),
        "moq",
        "source_type",
        "datasheet",
        first_price_from_json().alias("first_price"),
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        F.coalesce("demand_index", F.lit(0.0)).alias("demand_index"),
    )


def scoring_input(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scoring population: newest valid recent offer per part with current demand and first price."""
    return population_from(read_table(spark, data_dir, "part_listings"), read_table(spark, data_dir, "part_demand"), as_of)


def _place() -> list[Column]:
    """Where a row is stored; tells copies of a delivery apart, so that each is drawn by itself."""
    return [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def load_sample(spark: SparkSession, data_dir: str, limit: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random sample of valid offers with every matching non-negative demand row attached."""
    listings = read_table(spark, data_dir, "part_listings")
    offers = listings.where(_valid_pn(allow_empty=True) & (F.col("inventory") >= 0)).select(
        "listing_id", *LISTING_COLUMNS, *_place()
    )
    sample = exact_sample(offers, limit, seed, ["listing_id", "_file", "_row"])
    demand = (
        read_table(spark, data_dir, "part_demand")
        .where(F.col("demand_all_time") >= 0)
        .select("pn", "demand_all_time", demand_index_from_json().alias("demand_index"))
    )
    joined = sample.join(demand, "pn", "left")
    return joined.select(
        "listing_id",
        "pn",
        "pn_clean",
        "desc",
        "category",
        "manuf",
        "inventory",
        leadtime_weeks().alias("leadtime_weeks"),
        "moq",
        "source_type",
        "datasheet",
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        F.coalesce("demand_index", F.lit(0.0)).alias("demand_index"),
    )


def best_listings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: int = 1000) -> DataFrame:
    """Best recent offer per cleaned part number; top ``limit`` in stock and by stock."""
    listings = read_table(spark, data_dir, "part_listings")
    cand = listings.where(_valid_pn() & (F.col("inventory") >= 0) & _since("timestamp", as_of, 30))
    cols = ["pn", "listing_id", "timestamp", "leadtime", "desc", "category", "manuf", "inventory", "moq", "source_type", "datasheet"]
    best = preferred_offer_per_clean_part(cand, cols)
    ordered = best.orderBy(
        (F.col("inventory") > 0).desc(), F.col("inventory").desc(), F.col("pn_clean").asc_nulls_last()
    ).limit(limit)
    return ordered.select("pn_clean", *cols, leadtime_weeks().alias("leadtime_weeks"))


def best_per_clean_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preferred offer per cleaned part number over the whole history."""
    listings = read_table(spark, data_dir, "part_listings")
    cand = listings.where(_valid_pn() & (F.col("inventory") >= 0))
    return preferred_offer_per_clean_part(
        cand, ["listing_id", "pn", "inventory", "source_type", "leadtime", "moq", "timestamp"]
    )


def latest_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest offer of every part number (exact text) over the whole history."""
    listings = read_table(spark, data_dir, "part_listings")
    cols = ["listing_id", "pn_clean", "desc", "category", "manuf", "inventory", "leadtime", "moq", "source_type", "datasheet", "pricing", "timestamp", "ingested_at"]
    return latest_offer_per_part(listings.where(F.col("pn").isNotNull()), columns=cols).select("pn", *cols)


def top_demand(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Highest-demand rows that carry a usable demand index."""
    d = read_table(spark, data_dir, "part_demand").withColumns(
        {"demand_index": demand_index_from_json(), "demand_periods": demand_periods_from_json()}
    )
    rows = d.where(
        _valid_pn()
        & (F.col("demand_all_time") >= 0)
        & F.col("demand_totals").isNotNull()
        & F.col("demand_index").isNotNull()
    )
    return rows.orderBy(F.col("demand_all_time").desc(), F.col("pn").asc(), F.col("created_at").desc()).limit(limit).select(
        "pn", "demand_all_time", "demand_totals", "demand_index", "demand_periods", "created_at"
    )


def _demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_demand").select(
        "pn", "demand_all_time", demand_index_from_json().alias("demand_index")
    )


def scoring_batch(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    batch_filter: Column | None = None,
    batch_size: int = 100000,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """Newest offer per part of the last three days with demand and unscaled features.

    Dead offers (no stock and a lead time over 12 weeks, or an unknown test)
    are dropped and the ``batch_size`` most demanded rows are kept.
    """
    listings = read_table(spark, data_dir, "part_listings")
    offers = listings.where(_valid_pn(allow_empty=True) & _since("timestamp", as_of, 3))
    if batch_filter is not None:
        offers = offers.where(batch_filter)
    latest = latest_offer_per_part(offers, columns=LISTING_COLUMNS[1:])
    joined = latest.join(_demand_rows(spark, data_dir), "pn", "left").withColumns(
        {
            "demand_all_time": F.coalesce("demand_all_time", F.lit(0).cast("bigint")),
            "demand_index": F.coalesce("demand_index", F.lit(0.0)),
        }
    )
    feats = batch_selection_features(joined)
    alive = feats.where(~((F.col("inventory") == 0) & (F.col("leadtime_weeks") > 12)))
    clock = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    top = alive.orderBy(
        F.col("demand_all_time").desc(), F.col("availability_score").desc(), F.col("pn").asc(), F.col("demand_index").desc()
    ).limit(batch_size)
    return top.select(
        *OFFER_COLUMNS,
        "in_stock",
        "immediate_availability",
        "is_authorized",
        "has_datasheet",
        "availability_score",
        "log_inventory",
        "log_moq",
        "inv_leadtime",
        "inv_moq",
        clock.alias("processed_at"),
    )


def changed_keys_from(listings: DataFrame, demand: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Distinct pn with an offer or a demand row dated on or after as_of - days."""
    a = listings.where(F.col("pn").isNotNull() & _since("timestamp", as_of, days)).select(
        "pn", F.lit(True).alias("from_listings"), F.lit(False).alias("from_demand")
    )
    b = demand.where(F.col("pn").isNotNull() & _since("created_at", as_of, days)).select(
        "pn", F.lit(False).alias("from_listings"), F.lit(True).alias("from_demand")
    )
    return a.unionByName(b).groupBy("pn").agg(
        F.max("from_listings").alias("from_listings"), F.max("from_demand").alias("from_demand")
    )


def changed_keys(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Part numbers whose offers or demand changed in the look-back, and where."""
    return changed_keys_from(read_table(spark, data_dir, "part_listings"), read_table(spark, data_dir, "part_demand"), as_of, days)


def incremental_batch_from(listings: DataFrame, demand: DataFrame, as_of=DEFAULT_AS_OF, limit: int | None = 100000) -> DataFrame:
    keys = changed_keys_from(listings, demand, as_of, 1).select("pn")
    offers = listings.where(F.col("pn").isNotNull() & _since("timestamp", as_of, 7)).join(keys, "pn", "left_semi")
    dem = demand.select("pn", "demand_all_time", demand_index_from_json().alias("demand_index"), "demand_totals")
    # One offer and one demand row per part before they meet.
    newest = keep_best(offers, ["pn"], [F.col("timestamp"), F.col("listing_id")], LISTING_COLUMNS[1:])
    most = keep_best(
        dem.where(F.col("pn").isNotNull()),
        ["pn"],
        [F.col("demand_all_time"), F.col("demand_index"), F.col("demand_totals")],
        ["demand_all_time", "demand_index"],
    )
    out = newest.join(most, "pn", "left").select(
        "pn",
        "pn_clean",
        "desc",
        "category",
        "manuf",
        "inventory",
        leadtime_weeks().alias("leadtime_weeks"),
        "moq",
        "source_type",
        "datasheet",
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        F.coalesce("demand_index", F.lit(0.0)).alias("demand_index"),
    )
    if limit is None:
        return out
    return out.orderBy(F.col("demand_all_time").desc(), F.col("pn").asc()).limit(limit)


def incremental_batch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: int = 100000) -> DataFrame:
    """Parts changed since yesterday with their newest recent offer and demand, most demanded first."""
    return incremental_batch_from(read_table(spark, data_dir, "part_listings"), read_table(spark, data_dir, "part_demand"), as_of, limit)


def in_demand_sample(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED, size: int = 1000
) -> DataFrame:
    """Up to ``size`` random in-stock recent parts with positive demand, with their offer and demand rows."""
    listings = read_table(spark, data_dir, "part_listings")
    demand = read_table(spark, data_dir, "part_demand")
    offers = listings.where(_valid_pn() & (F.col("inventory") > 0) & _since("timestamp", as_of, 7))
    latest = latest_offer_per_part(offers, columns=LISTING_COLUMNS[1:])
    positive = demand.where(F.col("demand_all_time") > 0).select("pn")
    eligible = latest.join(positive, "pn", "left_semi")
    drawn = exact_sample(eligible.select("pn"), size, seed, ["pn"])
    chosen = latest.join(drawn, "pn", "left_semi")
    joined = chosen.join(_demand_rows(spark, data_dir), "pn", "left")
    out = joined.select(
        "pn",
        "pn_clean",
        "desc",
        "category",
        "manuf",
        "inventory",
        leadtime_weeks().alias("leadtime_weeks"),
        "moq",
        "source_type",
        "datasheet",
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        "demand_index",
    )
    return out.orderBy(F.col("demand_all_time").desc(), F.col("inventory").desc(), F.col("pn"), F.col("demand_index").desc())


EXPORT_COLUMNS = ["pn", "pn_clean", "desc", "category", "manuf", "inventory", "leadtime", "moq", "source_type", "datasheet", "leadtime_weeks", "demand_all_time", "demand_index"]


def export_sample_rows(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    first_draw: int = 150000,
    final_draw: int = 100000,
) -> DataFrame:
    """Random recent orderable offers, newest sampled row per part, with nested demand."""
    listings = read_table(spark, data_dir, "part_listings")
    cand = listings.where(
        _valid_pn()
        & _since("timestamp", as_of, 7)
        & ((F.col("inventory") > 0) | (F.col("moq") < 10000))
    ).select("listing_id", "timestamp", *LISTING_COLUMNS, *_place())
    first = exact_sample(cand, first_draw, seed, ["listing_id", "_file", "_row"])
    nested = read_table(spark, data_dir, "part_demand_nested").select(
        "pn", "demand_all_time", nested_demand_index().alias("demand_index")
    )
    joined = first.join(nested, "pn", "left")
    kept = keep_best(
        joined,
        ["pn"],
        [F.col("timestamp"), F.col("demand_all_time"), F.col("listing_id"), F.col("demand_index")],
        [*LISTING_COLUMNS[1:], "demand_all_time", "demand_index"],
    )
    final = exact_sample(kept, final_draw, seed + 1, ["pn"])
    return final.select(
        *LISTING_COLUMNS,
        leadtime_weeks().alias("leadtime_weeks"),
        F.coalesce("demand_all_time", F.lit(0).cast("bigint")).alias("demand_all_time"),
        "demand_index",
    ).select(*EXPORT_COLUMNS)


def export_sample(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    first_draw: int = 150000,
    final_draw: int = 100000,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the export sample as CSV with a header and return it as read back."""
    rows = export_sample_rows(spark, data_dir, as_of, seed, first_draw, final_draw)
    path = output_dir or run_folder(spark, "export_sample")
    write_csv(rows, path)
    return read_csv(spark, path, schema=rows.schema)


def sql_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled, uncapped batch-selection features of every offer row."""
    feats = batch_selection_features(read_table(spark, data_dir, "part_listings"))
    return feats.select(
        "listing_id",
        "leadtime_weeks",
        "in_stock",
        "immediate_availability",
        "is_authorized",
        "has_datasheet",
        "availability_score",
        "log_inventory",
        "log_moq",
        "inv_leadtime",
        "inv_moq",
    )


def leadtime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lead-time text of offers and feed lines, its weeks and row count."""
    texts = read_table(spark, data_dir, "part_listings").select("leadtime").unionByName(
        read_table(spark, data_dir, "listing_feed").select("leadtime")
    )
    counted = texts.where(F.col("leadtime").isNotNull()).groupBy("leadtime").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("leadtime", leadtime_weeks().alias("leadtime_weeks"), "rows")


def demand_index_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """First period's demand index and period count of every JSON demand row."""
    return read_table(spark, data_dir, "part_demand").select(
        "pn",
        "created_at",
        "demand_all_time",
        demand_index_from_json().alias("demand_index"),
        demand_periods_from_json().alias("demand_periods"),
    )


def demand_index_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """First period's demand index and period count of every nested demand row."""
    return read_table(spark, data_dir, "part_demand_nested").select(
        "pn",
        "demand_all_time",
        nested_demand_index().alias("demand_index"),
        nested_demand_periods().alias("demand_periods"),
    )


def random_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) offer rows, uniformly at random, fixed by the seed."""
    rows = read_table(spark, data_dir, "part_listings").select("listing_id", "pn", "inventory", "moq", "timestamp", *_place())
    return exact_sample(rows, n, seed, ["listing_id", "_file", "_row"]).drop("_file", "_row")


def sample_methods(
    spark: SparkSession,
    data_dir: str,
    method: str = "random",
    size: int = 10000,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Development sample of the scoring population: random, top demand or balanced by category."""
    pop = scoring_input(spark, data_dir, as_of).select("pn", "category", "demand_all_time")
    if method == "random":
        return exact_sample(pop, size, seed, ["pn"])
    if method == "top_demand":
        return pop.orderBy(F.col("demand_all_time").desc(), F.col("pn").asc()).limit(size)
    if method == "balanced":
        categories = pop.select("category").distinct().count()
        quota = size // max(categories, 1)
        return quota_sample(pop, "category", quota, seed, ["pn"])
    raise ValueError(f"unknown sampling method {method!r}")
