"""Questions about the offer market: sources, price breaks, lost demand, and the feed's current offers."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrank.functions.columns import leadtime_weeks, utc_date
from stockrank.operators.dedupe import keep_best, latest_offer_per_part
from stockrank.plans.extract import DEFAULT_AS_OF, offers_in_population
from stockrank.plans.jobs import parse_feed
from stockrank.sources.keyed import KeyedTable
from stockrank.sources.sinks import cut_lineage, run_folder
from stockrank.sources.tables import LISTING_FEED_SCHEMA, read_table, table_path


def supplier_authorization_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of offers from authorised sources per category and day, and its change since the day before with offers."""
    offers = read_table(spark, data_dir, "part_listings").where(F.col("timestamp").isNotNull())
    offers = offers.select("listing_id", "category", "source_type", utc_date("timestamp").alias("offer_date")).distinct()
    daily = offers.groupBy("category", "offer_date").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("source_type") == "Authorized").alias("authorized_offers")
    )
    share = F.round(F.col("authorized_offers") * 100 / F.col("offers"), 2)
    before = F.lag("authorized_pct").over(Window.partitionBy("category").orderBy("offer_date"))
    return daily.withColumn("authorized_pct", share).withColumn("change_points", F.col("authorized_pct") - before)


def unmatched_demand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered part numbers whose demand is filed under another letter case or with stray spaces."""
    alike = F.translate(F.trim("pn"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    demand = read_table(spark, data_dir, "part_demand").where(F.col("pn").isNotNull() & (F.col("demand_all_time") >= 0))
    offers = read_table(spark, data_dir, "part_listings").where(F.trim("pn") != "").select("pn", "listing_id").distinct()
    parts = offers.groupBy("pn").agg(F.count(F.lit(1)).alias("offers"))
    lost = parts.join(demand.select("pn"), "pn", "left_anti").withColumn("_alike", alike)
    named = demand.select(alike.alias("_alike"), F.col("pn").alias("demand_pn"), "demand_all_time", "created_at")
    order = [F.col("created_at"), F.col("demand_all_time"), F.col("demand_pn")]
    best = keep_best(named, ["_alike"], order, ["demand_pn", "demand_all_time", "created_at"])
    return lost.join(best, "_alike").select("pn", "demand_pn", "demand_all_time", "created_at", "offers")


def price_break_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price features from all quantity breaks of each part's current offer.

    Only breaks of current offers are looked at, and each offer's stay together
    in its row.
    """
    offers = offers_in_population(read_table(spark, data_dir, "part_listings"), as_of)
    current = latest_offer_per_part(offers, columns=["listing_id", "moq"])
    moq = F.when(F.isnan("moq") | F.col("moq").isNull() | (F.col("moq") < 1), 1.0).otherwise(F.col("moq"))
    usable = F.filter("breaks", lambda b: (b["qty"] >= 1) & (b["price"] > 0) & (b["price"] < float("inf")))
    by_qty = F.array_sort(F.transform(usable, lambda b: F.struct(b["qty"].alias("qty"), b["price"].alias("price"))))
    # Of several prices for one quantity, the lowest comes first.
    first_of_qty = F.filter("by_qty", lambda b, i: ~b["qty"].eqNullSafe(F.get("by_qty", i - 1)["qty"]))
    up_to_moq = F.filter("by_qty", lambda b: b["qty"] <= F.col("moq"))
    total = F.aggregate("by_qty", F.lit(0.0), lambda n, b: n + b["price"])
    entry_price = F.get("by_qty", F.lit(0))["price"]
    features = (
        current.select("pn", "listing_id", moq.alias("moq"))
        .join(read_table(spark, data_dir, "price_ladders"), "listing_id", "left")
        .withColumn("by_qty", by_qty)
        .withColumn("by_qty", first_of_qty)
        .select(
            "pn",
            "listing_id",
            F.when(F.col("by_qty").isNull(), 0).otherwise(F.size("by_qty")).cast("bigint").alias("break_count"),
            entry_price.alias("entry_price"),
            F.coalesce(F.get(up_to_moq, F.size(up_to_moq) - 1)["price"], entry_price).alias("moq_price"),
            F.when(F.size("by_qty") > 0, total / F.size("by_qty")).alias("mean_price"),
            F.array_min(F.transform("by_qty", lambda b: b["price"])).alias("lowest_price"),
        )
        .dropDuplicates(["pn", "listing_id"])
    )
    names = ("moq_price", "mean_price", "lowest_price")
    known = {n: F.coalesce(F.col(n), F.lit(0.0)) for n in names}
    return features.select(
        "pn",
        "listing_id",
        "break_count",
        "entry_price",
        *names,
        (1 - F.col("lowest_price") / F.col("entry_price")).alias("max_discount"),
        *[f for n in names for f in (F.log1p(known[n]).alias(f"log_{n}"), (1 / (1 + known[n])).alias(f"inv_{n}"))],
    )


FEED_OFFER_COLUMNS = [
    "pn", "origin", "listing_id", "feed_file", "line_no", "pn_clean", "desc", "category", "manuf", "inventory", "moq",
    "leadtime", "leadtime_weeks", "source_type", "datasheet", "timestamp",
]


def feed_current_offers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current offer per part number over the offer table and the typed supplier feed.

    Feed lines that do not parse are written to a quarantine table with their
    reason. The current offers are a keyed table, so merging a feed again
    changes nothing.
    """
    folder = output_dir.rstrip("/") if output_dir else run_folder(spark, "feed_current_offers")
    feed = cut_lineage(parse_feed(spark.read.schema(LISTING_FEED_SCHEMA).parquet(table_path(data_dir, "listing_feed"))), "parsed_feed")
    feed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine")
    lines = feed.where(F.col("reason").isNull()).withColumns({"origin": F.lit("feed"), "listing_id": F.lit(None).cast("bigint")})
    offers = read_table(spark, data_dir, "part_listings").where(F.col("pn").isNotNull()).withColumns(
        {"origin": F.lit("offers"), "feed_file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint"), "leadtime_weeks": leadtime_weeks()}
    )
    both = offers.select(*FEED_OFFER_COLUMNS).unionByName(lines.select(*FEED_OFFER_COLUMNS))
    order = [F.col(c) for c in ("timestamp", "origin", "feed_file", "line_no", "listing_id")]
    table = KeyedTable(spark, f"{folder}/current", ["pn"], order, FEED_OFFER_COLUMNS)
    table.merge(both, ["offers-and-feed"])
    return table.read().select(*FEED_OFFER_COLUMNS)
