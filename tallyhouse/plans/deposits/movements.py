"""Attribution of deposit balance changes to account movements, growth and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.operators.series import (
    MONTH,
    get_date_bounds,
    filter_on_dates,
    pair_months,
)
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.rates import build_month_end_rates, effective_usd_rate
from tallyhouse.sources.tables import read_table


def build_balance_bridge(accounts: DataFrame) -> DataFrame:
    """Reconcile opening to closing deposit balances per month and currency.

    ``closing = opening + appeared - vanished + increase - decrease``. Accounts present in only one of the two
    months contribute to ``appeared`` or ``vanished``; those present in both, to ``increase`` or ``decrease``.
    """
    deposits = accounts.filter(is_category("dep"))
    first_period, last_period = get_date_bounds(deposits, PERIOD)
    balances = deposits.select(
        "acct_id",
        "ccy",
        month_index(PERIOD).alias(MONTH),
        F.zeroifnull(to_cents("balance")).alias("amount"),
    )
    is_later = F.col("is_later")
    positions = (
        pair_months(balances, 1, first_period, last_period)
        .groupBy("acct_id", "ccy", MONTH)
        .agg(
            sum_if(~is_later, "amount").alias("before"),
            sum_if(is_later, "amount").alias("after"),
        )
    )
    opening, closing = F.col("before"), F.col("after")
    components = {
        "opening": opening,
        "appeared": F.when(opening.isNull(), closing),
        "vanished": F.when(closing.isNull(), opening),
        "increase": F.when(closing > opening, closing - opening),
        "decrease": F.when(closing < opening, opening - closing),
        "closing": closing,
    }
    return (
        positions.groupBy(MONTH, "ccy")
        .agg(
            *(
                from_cents(F.zeroifnull(F.sum(expr))).alias(name)
                for name, expr in components.items()
            )
        )
        .select(end_of_month(F.col(MONTH) + 1).alias(PERIOD), "ccy", *components)
    )


def compute_growth_and_fx_effects(
    accounts: DataFrame, quotes: DataFrame, as_of: DateLike
) -> DataFrame:
    """Split each customer's year-over-year change in USD deposits into volume and exchange-rate effects.

    The volume effect uses opening rates and the exchange-rate effect uses closing balances, so the two sum to
    the total change. Currencies without a rate on either date are excluded.
    """
    period_ends = {"prev": month_end(as_of, -12), "curr": month_end(as_of)}
    balance = to_cents("balance")
    currency = F.col("ccy")
    positions = (
        filter_on_dates(
            drop_null_customers(accounts).filter(is_category("dep")),
            PERIOD,
            period_ends.values(),
        )
        .groupBy("uen", currency)
        .agg(
            *(
                F.zeroifnull(sum_if(F.col(PERIOD) == period_end, balance)).alias(label)
                for label, period_end in period_ends.items()
            )
        )
    )
    rates = build_month_end_rates(quotes)
    for label, period_end in period_ends.items():
        with_rates = rates.attach(positions, currency, F.lit(period_end))
        positions = with_rates.withColumn(
            f"{label}_rate", effective_usd_rate(currency)
        ).drop("usd_rate")
    prev_balance, curr_balance, prev_rate, curr_rate = map(
        F.col, ("prev", "curr", "prev_rate", "curr_rate")
    )
    measures = {
        "prev_usd": prev_balance * prev_rate,
        "curr_usd": curr_balance * curr_rate,
        "volume_effect": (curr_balance - prev_balance) * prev_rate,
        "fx_effect": curr_balance * (curr_rate - prev_rate),
    }
    return (
        positions.dropna(subset=["prev_rate", "curr_rate"])
        .groupBy("uen")
        .agg(*(from_cents(F.sum(expr)).alias(name) for name, expr in measures.items()))
    )


def deposit_balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly deposit changes into added accounts, removed accounts, increases and decreases."""
    return build_balance_bridge(read_accounts(spark, data_dir))


def deposit_growth_fx_split(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Split each customer's yearly change in USD deposits into constant-currency growth and exchange-rate effects."""
    return compute_growth_and_fx_effects(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates"), as_of
    )
