"""Build a slowly changing dimension (SCD Type 2) of account attributes from monthly snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.accounts import PERIOD, read_accounts

# Customer, product, branch and risk class.
TRACKED_ATTRIBUTES = ("uen", "prod_cd", "src_trnst_nbr", "rsk_tp_id")


def build_attribute_history(
    accounts: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Collapse an account's consecutive reported periods with unchanged attributes into one row per version.

    A missing month does not close a version. Conflicting rows for a period are deduplicated by keeping the first when
    sorted by ``attributes`` (ascending, nulls last), so the window functions see one row per month.
    """
    nulls_last_key = F.struct(
        *(field for name in attributes for field in (F.isnull(name), name))
    )
    monthly_states = accounts.groupBy("acct_id", PERIOD).agg(
        F.min(nulls_last_key).alias("state")
    )

    account_window = Window.partitionBy("acct_id").orderBy(PERIOD)
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = monthly_states.withColumns(
        {
            "is_change": ~F.col("state").eqNullSafe(
                F.lag("state").over(account_window)
            ),
            "period_before": F.lag(PERIOD).over(account_window),
            "final_period": F.max(PERIOD).over(unbounded_window),
        }
    ).filter("is_change")
    version_end = F.lead("period_before").over(account_window)
    return version_starts.select(
        "acct_id",
        F.row_number().over(account_window).alias("version_no"),
        *(f"state.{name}" for name in attributes),
        F.col(PERIOD).alias("first_period"),
        F.coalesce(version_end, "final_period").alias("last_period"),
        version_end.isNull().alias("is_latest"),
    )


def account_attribute_history(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build an SCD Type 2 history of each account's customer, product, branch and risk class."""
    return build_attribute_history(read_accounts(spark, data_dir), attributes)
