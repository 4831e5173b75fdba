"""What is behind high scores: how each part got its own, and what is known about the parts on top."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrank.config import ScoringConfig
from stockrank.operators.scoring import score_population
from stockrank.plans.extract import DEFAULT_AS_OF
from stockrank.plans.scoring_jobs import scoring_columns
from stockrank.sources.tables import read_table


def explain_scores(scored: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """One row per part and step of its score, from a frame that ``score_population`` scored with ``config``.

    Steps are the weighted features, the rule that zeroes unavailable parts,
    and the boosts, in the order in which they count. ``contribution`` is what
    a step added or took away, and ``score_after`` the score once it counts.
    """
    score, steps = F.lit(0.0), []
    for feature, weight in config.weights:
        part = F.coalesce(F.col(feature).cast("double"), F.lit(0.0)) * F.lit(weight) if feature in scored.columns else F.lit(0.0)
        score = score + part
        steps.append((feature, part, score))
    unavailable = F.expr("inventory = 0 and leadtime_weeks > 12")
    steps.append(("zeroed_unavailable", F.when(unavailable, -score).otherwise(0.0), F.col("base_score")))
    score = F.col("base_score")
    for boost in config.boosts:
        boosted = F.when(F.expr(boost.condition), score * F.lit(boost.multiplier)).otherwise(score)
        steps.append((boost.name, boosted - score, boosted))
        score = boosted
    rows = [
        F.struct(
            F.lit(i).cast("long").alias("step"), F.lit(name).alias("component"), change.alias("contribution"), after.alias("score_after")
        )
        for i, (name, change, after) in enumerate(steps, 1)
    ]
    return scored.select("pn", F.inline(F.array(*rows)))


def score_explanation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every part's default score, step by step."""
    return explain_scores(score_population(scoring_columns(spark, data_dir, as_of)))


DESCRIPTIVE_FIELDS = ("desc", "category", "manuf", "datasheet")


def _given(field: str):
    return F.trim(F.col(field)) != ""


def enrich_priority_parts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, min_score: float = 80.0) -> DataFrame:
    """High-priority parts with their descriptive fields completed from their other offers, best first.

    A field that the current offer leaves out, or fills with spaces only, is taken from
    the part's newest offer that has it. ``filled_fields`` names those, and
    ``missing_fields`` the ones that no offer has.
    """
    scored = score_population(scoring_columns(spark, data_dir, as_of, "desc", "category", "manuf"))
    parts = scored.where(F.col("priority_score") >= min_score).select("pn", "priority_score", "score_percentile", *DESCRIPTIVE_FIELDS)
    lacking = parts.where(~F.coalesce(F.expr(" and ".join(f"trim(`{f}`) != ''" for f in DESCRIPTIVE_FIELDS)), F.lit(False)))
    offers = read_table(spark, data_dir, "part_listings").select("pn", "timestamp", "listing_id", *DESCRIPTIVE_FIELDS)
    # One row per part from each task, so a part with very many offers is not gathered in one.
    newest = F.struct("timestamp", "listing_id")
    found = offers.join(lacking.select("pn"), "pn", "left_semi").groupBy("pn").agg(
        *[F.max_by(f, F.when(_given(f), newest)).alias(f"_{f}") for f in DESCRIPTIVE_FIELDS]
    )
    joined = parts.join(found, "pn", "left")
    own = {f: F.coalesce(_given(f), F.lit(False)) for f in DESCRIPTIVE_FIELDS}
    names = lambda test: F.array_compact(F.array(*[F.when(test(f), F.lit(f)) for f in DESCRIPTIVE_FIELDS]))
    return joined.select(
        "pn",
        "priority_score",
        "score_percentile",
        *[F.when(own[f], F.col(f)).otherwise(F.col(f"_{f}")).alias(f) for f in DESCRIPTIVE_FIELDS],
        names(lambda f: ~own[f] & F.col(f"_{f}").isNotNull()).alias("filled_fields"),
        names(lambda f: ~own[f] & F.col(f"_{f}").isNull()).alias("missing_fields"),
    ).orderBy(F.col("priority_score").desc(), "pn")
