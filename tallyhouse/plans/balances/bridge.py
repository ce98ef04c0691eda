"""Year-over-year balance bridge per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    CATEGORY,
    LABELS,
    PERIOD,
    read_accounts,
    drop_null_customers,
)


def build_yearly_bridge(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Break down the change in each customer's unconverted deposit and loan balances over the year to ``as_of``.

    ``closing = opening + opened - closed + moved_in - moved_out + growth``. An account has moved if it exists on
    both dates under a different customer or category. The rollups report such moves as growth, though none occurred.
    """
    snapshot_dates = {"before": month_end(as_of, -12), "after": month_end(as_of)}
    balance = F.zeroifnull(to_cents("balance"))
    positions = (
        filter_on_dates(accounts, PERIOD, snapshot_dates.values())
        .groupBy("acct_id", "uen", CATEGORY)
        .agg(
            *(
                sum_if(F.col(PERIOD) == day, balance).alias(name)
                for name, day in snapshot_dates.items()
            )
        )
    )
    opening, closing, exists_at_start, exists_at_end = map(
        F.col, ("before", "after", "existed", "remains")
    )
    flagged_positions = with_group_totals(
        positions, "acct_id", existed=F.count(opening) > 0, remains=F.count(closing) > 0
    )
    components = {
        "opening": opening,
        "opened": F.when(~exists_at_start, closing),
        "closed": F.when(~exists_at_end, opening),
        "moved_in": F.when(exists_at_start & opening.isNull(), closing),
        "moved_out": F.when(exists_at_end & closing.isNull(), opening),
        "growth": closing - opening,
        "closing": closing,
    }
    return (
        drop_null_customers(flagged_positions)
        .filter(F.col(CATEGORY).isin(*LABELS.values()))
        .groupBy("uen", CATEGORY)
        .agg(
            *(
                from_cents(F.zeroifnull(F.sum(amount))).alias(name)
                for name, amount in components.items()
            )
        )
    )


def customer_balance_bridge(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Split each customer's yearly change in deposits and loans into growth and opened, closed and moved accounts."""
    return build_yearly_bridge(read_accounts(spark, data_dir), as_of)
