"""Test the core jobs and their parameters on small inputs with hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.accounts import PERIOD, PRODUCT_LEVELS, read_accounts
from tallyhouse.plans.balances.bridge import build_yearly_bridge
from tallyhouse.plans.balances.calendar_year import (
    build_borrower_linkage,
    calendar_year_comparison,
    compare_calendar_years,
)
from tallyhouse.plans.balances.categories import product_category_rollup
from tallyhouse.plans.balances.currencies import non_revolving_balances
from tallyhouse.plans.balances.flat_rate import (
    compute_account_metrics,
    compute_yoy_by_currency,
)
from tallyhouse.plans.balances.last_report import at_last_report
from tallyhouse.plans.balances.rolling import rolling_rollup
from tallyhouse.plans.ledger import month_column
from tallyhouse.plans.maintenance.conforming import unify_source_layouts
from tallyhouse.plans.products.hierarchy import distinct_product_levels
from tallyhouse.plans.products.holdings import product_lists
from tallyhouse.plans.quality.loads import compute_load_controls
from tallyhouse.plans.validation import spot_checks
from tallyhouse.plans.volumes.monthly import current_and_trailing_volume
from tallyhouse.plans.volumes.reshape import build_wide_transactions, unpivot_reports
from tallyhouse.plans.volumes.trailing import (
    TOTAL,
    TrailingMetric,
    with_running_totals,
    with_trailing_total,
)
from tallyhouse.plans.volumes.wide import wide_volumes
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.streaming.postings import stream_monthly_incoming_volume
from tests.support import assert_same_rows, collect_by_key, create_dataframe

ACCOUNTS_SCHEMA = (
    "uen string, rpt_prd_end_dt string, prod_nm string, ccy string, balance double, exg_rate_val double, "
    "txn_vol double, " + ", ".join(f"{level} string" for level in PRODUCT_LEVELS)
)
EXTRACT_SCHEMA = (
    "uen string, rpt_prd_end_date string, prod_nm string, level_1_product_description string, balance double, "
    "cad_to_us_exchange_rate double"
)


def accounts(spark, *rows):
    defaults = {
        "uen": "a",
        PERIOD: "2024-12-31",
        "lvl1_prod_dsc": "deposits",
        "lvl2_prod_dsc": "Term",
        "ccy": "CAD",
    }
    return create_dataframe(spark, ACCOUNTS_SCHEMA, rows, exg_rate_val=0.75, **defaults)


def values(row, *columns):
    return tuple(row[column] for column in columns)


class TestRollingRollup:
    def test_compares_current_month_with_trailing_year_total(self, spark):
        accounts_df = accounts(
            spark,
            {"balance": 300.0, "prod_nm": "Savings"},
            {"balance": 100.0, "prod_nm": "Chequing", "exg_rate_val": None},
            {"balance": 40.0, "prod_nm": "Line", "lvl1_prod_dsc": "loans"},
            {"balance": 100.0, "prod_nm": "Savings", PERIOD: "2024-11-30"},
            {"balance": 100.0, "prod_nm": "Savings", PERIOD: "2024-01-31"},
            {"balance": 800.0, "prod_nm": "Old", PERIOD: "2023-12-31"},
            {"balance": 7.0, "uen": "gone", PERIOD: "2022-10-31"},
            {"balance": 7.0, "uen": None},
        )
        current = (225.0, 400.0, 30.0, 40.0, 1)
        trailing = (150.0, 200.0, 0.0, 0.0, 1)
        products = (["Chequing", "Line", "Savings"], ["Savings"], 1)
        zeros = (0.0, 0.0, 0.0, 0.0, 0)
        assert_same_rows(
            rolling_rollup(accounts_df, "2024-12-01"),
            [
                (
                    "a",
                    *current,
                    *trailing,
                    *products,
                    0.5,
                    None,
                    2.0,
                    date(2024, 12, 31),
                ),
                (
                    "gone",
                    *zeros,
                    *zeros,
                    [],
                    [],
                    0,
                    None,
                    None,
                    None,
                    date(2024, 12, 31),
                ),
            ],
        )
        calendar_row = collect_by_key(
            rolling_rollup(accounts_df, date(2024, 12, 31), calendar_months=True), "uen"
        )["a"]
        assert values(calendar_row, "prev_dep_bal_cad", "prd_prev") == (
            1000.0,
            ["Old", "Savings"],
        )

    def test_yoy_is_null_when_prior_year_sums_to_zero(self, spark):
        prior_rows = [
            {"balance": amount, PERIOD: "2024-06-30"} for amount in (0.1, 0.2, -0.3)
        ]
        row = rolling_rollup(
            accounts(spark, {"balance": 5.0}, *prior_rows), "2024-12-31"
        ).first()
        assert values(
            row,
            "prev_dep_bal_usd",
            "dep_bal_yoy",
            "rolling_bal_data_availability_indicator",
        ) == (0, None, 0)

    @pytest.mark.parametrize(
        "rollup", [lambda df: rolling_rollup(df, "2024-06-30"), at_last_report]
    )
    def test_accepts_date_or_string_periods(self, spark, awkward_dir, rollup):
        accounts_df = read_accounts(spark, awkward_dir)
        assert_same_rows(
            rollup(accounts_df.withColumn(PERIOD, F.col(PERIOD).cast("string"))),
            rollup(accounts_df),
        )

    def test_accepts_unified_sources(self, spark, awkward_dir):
        rollup_df = rolling_rollup(
            unify_source_layouts(spark, awkward_dir), "2024-12-31"
        )
        assert rollup_df.filter("uen = 'extract only'").count() == 1


def test_last_report_uses_latest_period_per_customer(spark):
    accounts_df = accounts(
        spark,
        {"balance": 100.0, PERIOD: "2023-06-30", "prod_nm": "New"},
        {"balance": 300.0, PERIOD: "2022-07-31", "prod_nm": "Recent"},
        {"balance": 900.0, PERIOD: "2022-06-30", "prod_nm": "Too old"},
        {"uen": "empty"},
    )
    latest = (75.0, 100.0, None, None)
    rolling = (300.0, 400.0, None, None)
    assert_same_rows(
        at_last_report(accounts_df),
        [
            (
                "a",
                *latest,
                *rolling,
                ["New", "Recent"],
                date(2023, 6, 30),
                -0.75,
                None,
                1,
            ),
            ("empty", *[None] * 8, [], date(2024, 12, 31), None, None, 0),
        ],
    )


def test_balances_convert_by_account_currency_and_exclude_revolving_products(spark):
    accounts_df = accounts(
        spark,
        {"balance": 100.0, "lvl1_prod_dsc": "brokered deposits"},
        {"balance": 30.0, "ccy": "USD"},
        {"balance": 1.0, "ccy": "USD", "exg_rate_val": 0.0},
        {"balance": 9.0, "ccy": "EUR"},
        {"balance": 9.0, "lvl1_prod_dsc": "Deposits"},
        {"balance": 9.0, "lvl2_prod_dsc": None},
        {"balance": 9.0, "lvl1_prod_dsc": "loans", "lvl2_prod_dsc": "Non-Revolving"},
    )
    assert_same_rows(
        non_revolving_balances(accounts_df, "2024-12-09"),
        [("a", 106.0, 140.0, None, None)],
    )


def test_flat_rate_reports_accept_custom_rate_and_product_total(spark):
    accounts_df = accounts(
        spark,
        {"balance": 100.0, "txn_vol": 10.0, PERIOD: "2024-02-29"},
        {"balance": 40.0, "txn_vol": 20.0, PERIOD: "2023-02-28", "ccy": "USD"},
    )
    february = collect_by_key(
        compute_yoy_by_currency(accounts_df, rate=2.0, product_total=8), PERIOD
    )[date(2024, 2, 29)]
    assert february[2:8] == (200.0, 100.0, 40.0, 20.0, 400.0, 400.0)
    assert february[14:] == (None, 10.0, 20.0, None, None, None, 2, 0.25)

    metrics = compute_account_metrics(
        accounts_df, 2.0, 8, prior_deposit=0.5, count_empty_levels=True
    ).first()
    columns = [
        "Deposit Balance in USD",
        "Year-over-Year Deposit Change in CAD",
        "Incoming Transaction Volume in USD",
    ]
    assert values(metrics, *columns, "Product Penetration") == (200.0, 100.0, 20.0, 0.5)


def test_yearly_bridge_does_not_count_account_transfers_as_growth(spark):
    prior = [(1, "a", 100.0), (2, "a", 20.0), (3, "a", 3.0)]
    current = [(1, "b", 150.0), (2, "a", 25.0), (4, "b", 4.0)]
    rows = [
        (period, "loans", *row)
        for period, snapshot in {"2023-06-30": prior, "2024-06-30": current}.items()
        for row in snapshot
    ]
    loans_df = spark.createDataFrame(
        rows, [PERIOD, "lvl1_prod_dsc", "acct_id", "uen", "balance"]
    )
    assert_same_rows(
        build_yearly_bridge(loans_df, "2024-06-01").drop("lvl1_prod_dsc"),
        [
            ("a", 123.0, 0.0, 3.0, 0.0, 100.0, 5.0, 25.0),
            ("b", 0.0, 4.0, 0.0, 150.0, 0.0, 0.0, 154.0),
        ],
    )


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    invalid_df = (
        accounts(spark).drop("ccy", "txn_vol").withColumn("balance", F.lit("5"))
    )
    with pytest.raises(
        SchemaError,
        match="ccy is missing; balance is string, not a number; txn_vol is missing",
    ):
        compute_yoy_by_currency(invalid_df)


class TestBorrowerExtract:
    @pytest.fixture
    def extract(self, spark):
        rows = [
            ("a", "2021-03-31", "Savings", "deposit", 60.0, 0.5),
            ("a", "2021-04-30", "Savings", "deposit", 80.0, 0.5),
            ("a", "2020-03-01", "Savings", "deposit", 10.0, 0.5),
            ("a", "2020-08-31", "Card", "card", 5.0, 0.5),
            ("a", "2020-08-31", None, "deposit", 30.0, 0.5),
            ("a", "2021-3-31", "Unread", "deposit", 999.0, 0.5),
            ("b", "2021-03-31", "Line", "loan", 20.0, 0.5),
        ]
        return spark.createDataFrame(rows, EXTRACT_SCHEMA)

    COLUMNS = (
        "uen",
        "dep_bal_curr_cad",
        "dep_bal_prev_usd",
        "dep_bal_yoy",
        "prd_curr",
        "prd_prev",
        "prd_penetration",
    )

    def test_comparison_keeps_only_depositors_and_lists_full_year_products(
        self, extract
    ):
        product_fields = (["Savings", "Savings"], ["Card", "Savings"], 0.0)
        expected = [
            ("a", 60.0, 20.0, 0.5, *product_fields),
            ("a", 80.0, 20.0, 1.0, *product_fields),
        ]
        assert_same_rows(
            compare_calendar_years(extract, 2021).select(*self.COLUMNS), expected
        )

    def test_linkage_keeps_all_borrowers_and_lists_same_month_products(self, extract):
        expected = [
            ("a", 60.0, 20.0, 0.5, ["Savings"], ["Savings"], 0.0),
            ("a", 80.0, 20.0, 1.0, ["Savings"], [], None),
            ("b", None, None, None, ["Line"], [], None),
        ]
        assert_same_rows(
            build_borrower_linkage(extract, 2021).select(*self.COLUMNS), expected
        )

    def test_comparison_accepts_custom_source_table(self, spark, extract):
        extract.createOrReplaceTempView("old_extract")
        assert (
            calendar_year_comparison(
                spark, "unused", year=2021, table="old_extract"
            ).count()
            == 2
        )

    def test_product_lists_keep_duplicates_and_rows_with_invalid_dates(self, extract):
        by_period = collect_by_key(
            product_lists(extract.union(extract)).filter("uen = 'a'"),
            "rpt_prd_end_date",
        )
        assert (
            by_period[date(2020, 8, 31)].product_list,
            by_period[None].product_list,
        ) == ("Card, Card", "Unread, Unread")

    def test_product_lists_optionally_count_duplicates(self, extract):
        single_period_df = extract.withColumn("rpt_prd_end_date", F.lit("2021-03-31"))
        by_customer = collect_by_key(
            product_lists(single_period_df, with_counts=True), "uen"
        )
        assert by_customer["a"].product_list == "Card (1), Savings (3), Unread (1)"


class TestVolumes:
    @staticmethod
    def wide(spark, num_months, **overrides):
        defaults = {
            month_column(month): float(month) for month in range(1, num_months + 1)
        }
        schema = ", ".join(
            [
                "uen string, rpt_prd_end_dt string",
                *(f"{name} double" for name in defaults),
            ]
        )
        return create_dataframe(spark, schema, [overrides], **defaults)

    def test_compares_latest_twelve_months_with_previous_six(self, spark):
        expected = (None, None, 0.5, 1.0, 39.0, 78.0, (78 - 93) / 93 * 100)
        assert_same_rows(wide_volumes(self.wide(spark, 18), rate=0.5), [expected])

    def test_yoy_is_null_when_older_month_columns_are_missing(self, spark):
        result_df = wide_volumes(self.wide(spark, 17))
        assert (result_df.dtypes[-1], result_df.first().inc_trx_yoy) == (
            ("inc_trx_yoy", "double"),
            None,
        )

    def test_null_month_propagates_to_total_unless_treated_as_zero(self, spark):
        wide_df = self.wide(spark, 18, sum_credit_trans8=None)
        assert [
            wide_volumes(wide_df, empty_as_zero=flag).first().inc_trx_prev_cad
            for flag in (False, True)
        ] == [None, 70]

    def test_trailing_volume_includes_only_current_month_customers(self, spark):
        rows = [
            ("a", "2023-03-31", 8.0, 0.5),
            ("a", "2022-03-31", 2.0, None),
            ("a", "2022-03-30", 9.0, 0.5),
        ]
        schema = "uen string, rpt_prd_end_dt string, sum_credit_trans1 double, exg_rate_val double"
        volumes_df = spark.createDataFrame(
            [*rows, ("b", "2023-02-28", 1.0, 0.5)], schema
        )
        assert_same_rows(
            current_and_trailing_volume(volumes_df, "2023-03-01"),
            [("a", 4.0, 8.0, 0.0, 2.0)],
        )

    def test_pivot_unpivot_round_trip_preserves_monthly_volumes(
        self, spark, awkward_dir
    ):
        unpivoted_df = unpivot_reports(build_wide_transactions(spark, awkward_dir))
        monthly_df = stream_monthly_incoming_volume(spark, awkward_dir).filter(
            "inc_trx_cad != 0"
        )
        assert_same_rows(
            unpivoted_df.filter("first_volume != 0").select(
                "uen", "month_end", "first_volume", "last_volume"
            ),
            monthly_df.select("uen", PERIOD, "inc_trx_cad", "inc_trx_cad"),
        )


def test_trailing_metric_supports_custom_ledger_schema(spark):
    rows = [
        (1, "k", "2020-05-01", "VALUE", 5.0),
        (2, "k", "2020-05-01", "VALUE", -5.0),
        (3, "k", "2022-01-01", "VALUE", 5.0),
        (4, "k", "2019-12-31", "VALUE", 100.0),
        (5, "other", "2020-05-01", "ELSE", 1.0),
    ]
    ledger_df = spark.createDataFrame(
        rows, "line int, owner string, day string, kind string, figure double"
    )
    metric = TrailingMetric(
        "owner", "VALUE", "2020-12-31", "kind", "day", "figure", "line"
    )
    trailing_df = with_trailing_total(ledger_df, metric).select("line", TOTAL)
    running_df = with_running_totals(ledger_df, metric).select("line", TOTAL)
    assert_same_rows(trailing_df, [(line, 5.0) for line in range(1, 5)] + [(5, None)])
    assert_same_rows(
        running_df,
        [(line, total) for line in range(1, 5) for total in (0.0, 5.0)] + [(5, None)],
    )


@pytest.mark.parametrize(
    "check",
    [
        spot_checks.validate_deposit_balances,
        spot_checks.validate_term_loan_balances,
        spot_checks.validate_products_held,
        spot_checks.validate_transaction_running_sum,
    ],
)
def test_spot_checks_filter_by_date_range_and_customer(spark, awkward_dir, check):
    date_range = {"start": "2023-12-31", "end": date(2024, 12, 31)}
    customer_df = check(spark, awkward_dir, uen="09100457", **date_range)
    assert_same_rows(
        customer_df, check(spark, awkward_dir, **date_range).filter("uen = '09100457'")
    )
    assert customer_df.agg(F.min(PERIOD), F.max(PERIOD)).first() == (
        date(2023, 12, 31),
        date(2024, 12, 31),
    )


def test_running_sums_are_sorted_by_date(spark, awkward_dir, as_if_large, uncoalesced):
    periods = [
        row[PERIOD]
        for row in spot_checks.validate_transaction_running_sum(
            spark, awkward_dir
        ).collect()
    ]
    assert periods == sorted(periods)


def test_distinct_product_levels_accepts_custom_columns(spark, awkward_dir):
    assert_same_rows(
        distinct_product_levels(spark, awkward_dir, columns=["int_rate_tp"]),
        [("fixed",), (None,)],
    )


def test_load_controls_flag_missing_months_and_abnormal_row_counts(spark):
    row_counts = {1: 10, 2: 11, 3: 21, 5: 16, 6: 4}
    rows = [
        {PERIOD: date(2024, month, 28)}
        for month, count in row_counts.items()
        for _ in range(count)
    ]
    loads_df = create_dataframe(
        spark,
        f"src_stm_cd string, {PERIOD} date, uen string, balance double, exg_rate_val double",
        rows,
    )
    statuses = [
        row.status for row in compute_load_controls(loads_df).orderBy(PERIOD).collect()
    ]
    assert statuses == ["no_history", "ok", "too_many", "missing", "ok", "too_few"]


def test_last_report_keeps_customers_without_a_valid_date(spark):
    schema = f"uen string, {PERIOD} string, lvl1_prod_dsc string, prod_nm string, balance double, exg_rate_val double"
    periods = [("undated", "31/12/2024"), ("mixed", "?"), ("mixed", "2024-12-31")]
    rows = [{"uen": uen, PERIOD: period} for uen, period in periods]
    accounts_df = create_dataframe(
        spark,
        schema,
        rows,
        lvl1_prod_dsc="deposits",
        prod_nm="Savings",
        balance=2.0,
        exg_rate_val=1.0,
    )
    assert_same_rows(
        at_last_report(accounts_df)[
            "uen",
            "rolling_dep_bal_cad",
            "rolling_prd_list",
            "data_availability_indicator",
        ],
        [("undated", None, [], 0), ("mixed", 2.0, ["Savings"], 1)],
    )


def test_category_rollup_normalizes_category_filter(spark, awkward_dir):
    filtered_df = product_category_rollup(
        spark, awkward_dir, as_of="2024-12-03", categories=["LOANS ", "default_value"]
    )
    unfiltered_df = product_category_rollup(spark, awkward_dir)
    assert_same_rows(
        filtered_df, unfiltered_df.filter("category IN ('loans', 'default_value')")
    )
    assert filtered_df.select("category").distinct().count() == 2
