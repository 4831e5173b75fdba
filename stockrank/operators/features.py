"""Feature derivation for scoring, in three variants.

* ``derive_features``: the scoring features before scaling (log, inverse,
  flags, capped availability, demand score).
* ``impute_inputs``: the offline scorer's imputation, applied first.
* ``batch_selection_features``: the unscaled, uncapped variant used when a
  scoring batch is selected.

A feature is skipped when its input column is absent.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrank.config import DEFAULT_INVERSE_FEATURES, DEFAULT_LOG_FEATURES
from stockrank.functions.columns import flag, leadtime_weeks


def _nonneg(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn floating NaN into NULL so that missing values behave alike."""
    present = [c for c in cols if c in df.columns and dict(df.dtypes)[c] in ("double", "float")]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in present})


def derive_features(
    df: DataFrame,
    log_features: Sequence[str] = DEFAULT_LOG_FEATURES,
    inverse_features: Sequence[str] = DEFAULT_INVERSE_FEATURES,
) -> DataFrame:
    """Add the unscaled scoring features.

    log_<c> = ln(1 + max(c, 0)) and inv_<c> = 1 / (1 + max(c, 0)), NULL as 0.
    Flags are 1/0 with a NULL test as 0. availability_score is
    clip(0.5 in_stock + 0.3 immediate + 0.2 min(inventory / max(moq, 1), 10), 0, 2),
    NULL when inventory or moq is NULL. demand_score is demand_all_time, NULL as 0.
    """
    cols = set(df.columns)
    new: dict[str, Column] = {}
    for c in log_features:
        if c in cols:
            new[f"log_{c}"] = F.log1p(_nonneg(c))
    for c in inverse_features:
        if c in cols:
            new[f"inv_{c}"] = F.lit(1.0) / (F.lit(1.0) + _nonneg(c))
    if "source_type" in cols:
        new["is_authorized"] = flag(F.col("source_type") == "Authorized")
    if "datasheet" in cols:
        new["has_datasheet"] = flag(F.col("datasheet").isNotNull())
    if "inventory" in cols:
        new["in_stock"] = flag(F.col("inventory") > 0)
    if "leadtime_weeks" in cols:
        new["immediate_availability"] = flag(F.col("leadtime_weeks") == 0)
    out = df.withColumns(new)

    composite: dict[str, Column] = {}
    if "inventory" in cols and "moq" in cols:
        in_stock = F.col("in_stock") if "in_stock" in out.columns else F.lit(0)
        immediate = F.col("immediate_availability") if "immediate_availability" in out.columns else F.lit(0)
        ratio = F.least(F.col("inventory") / F.greatest(F.col("moq"), F.lit(1.0)), F.lit(10.0))
        raw = (in_stock * 0.5 + immediate * 0.3) + ratio * 0.2
        composite["availability_score"] = F.when(
            F.col("inventory").isNull() | F.col("moq").isNull(), F.lit(None).cast("double")
        ).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0)))
    if "demand_all_time" in cols:
        composite["demand_score"] = F.coalesce(F.col("demand_all_time"), F.lit(0)).cast("double")
    return out.withColumns(composite)


def impute_inputs(df: DataFrame) -> DataFrame:
    """Offline-scorer imputation: stock, lead time and demand NULL -> 0, MOQ NULL -> 1.

    An unknown lead time therefore counts as immediate availability.
    """
    fills = {"inventory": 0, "leadtime_weeks": 0, "demand_all_time": 0, "moq": 1.0}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(dict(df.dtypes)[c])) for c, v in fills.items() if c in df.columns}
    )


def batch_selection_features(df: DataFrame, leadtime_col: str = "leadtime") -> DataFrame:
    """Unscaled, uncapped features computed when a scoring batch is selected.

    availability_score = 0.5 in_stock + 0.3 immediate + 0.2 q with
    q = inventory / moq, or 0 when either is NULL or moq is 0, and no cap.
    log_inventory = ln(1 + inventory) with NULL as 0 (NULL when 1 + inventory <= 0);
    log_moq = ln(1 + moq) and inv_moq = 1 / (1 + moq) with NULL MOQ as 1;
    inv_leadtime = 1 / (1 + leadtime_weeks) with NULL as 0.
    """
    out = df
    if "leadtime_weeks" not in df.columns:
        out = out.withColumn("leadtime_weeks", leadtime_weeks(leadtime_col))
    inv = F.col("inventory")
    moq = F.col("moq")
    lt = F.col("leadtime_weeks")
    out = out.withColumns(
        {
            "in_stock": flag(inv > 0),
            "immediate_availability": flag(lt == 0),
            "is_authorized": flag(F.col("source_type") == "Authorized"),
            "has_datasheet": flag(F.col("datasheet").isNotNull()),
        }
    )
    q = F.coalesce(F.try_divide(inv.cast("double"), F.when(moq != 0, moq)), F.lit(0.0))
    moq1 = F.coalesce(moq, F.lit(1.0))
    return out.withColumns(
        {
            "availability_score": (F.col("in_stock") * 0.5 + F.col("immediate_availability") * 0.3) + q * 0.2,
            "log_inventory": F.ln(F.lit(1.0) + F.coalesce(inv, F.lit(0)).cast("double")),
            "log_moq": F.ln(F.lit(1.0) + moq1),
            "inv_leadtime": F.try_divide(F.lit(1.0), F.lit(1.0) + F.coalesce(lt, F.lit(0)).cast("double")),
            "inv_moq": F.try_divide(F.lit(1.0), F.lit(1.0) + moq1),
        }
    )
