"""Registry of the jobs that run on a directory of source tables, indexed by subject area and by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.models.anomalies import unusual_customer_months
from tallyhouse.models.attrition import deposit_attrition_scores
from tallyhouse.models.default_risk import credit_default_scores
from tallyhouse.models.forecast import incoming_volume_forecast
from tallyhouse.models.offers import next_product_offers
from tallyhouse.models.segments import customer_segments
from tallyhouse.plans.balances.averages import trailing_average_balances
from tallyhouse.plans.balances.bridge import customer_balance_bridge
from tallyhouse.plans.balances.calendar_year import (
    borrower_linkage_target,
    calendar_year_comparison,
)
from tallyhouse.plans.balances.categories import product_category_rollup
from tallyhouse.plans.balances.currencies import (
    all_currency_balances,
    current_balances_by_currency,
)
from tallyhouse.plans.balances.flat_rate import (
    account_metrics_report,
    customer_yoy_by_currency,
)
from tallyhouse.plans.balances.last_report import last_report_rollup
from tallyhouse.plans.balances.rolling import customer_rolling_rollup
from tallyhouse.plans.balances.summaries import customer_month_summaries
from tallyhouse.plans.credit.facilities import (
    facility_lead_times,
    revolving_utilization,
)
from tallyhouse.plans.credit.loans import loan_maturity_ladder, risk_class_migration
from tallyhouse.plans.customers.groups import (
    linked_customer_groups,
    ultimate_parent_exposure,
)
from tallyhouse.plans.customers.lifecycle import customer_lifecycle_counts
from tallyhouse.plans.deposits.branches import branch_balance_report
from tallyhouse.plans.deposits.concentration import (
    deposit_decile_migration,
    top_depositors,
)
from tallyhouse.plans.deposits.dormancy import dormant_deposit_accounts
from tallyhouse.plans.deposits.movements import (
    deposit_balance_bridge,
    deposit_growth_fx_split,
)
from tallyhouse.plans.maintenance.backfill import rollup_backfill
from tallyhouse.plans.maintenance.close import month_end_close
from tallyhouse.plans.maintenance.conforming import (
    clean_flags_and_durations,
    unify_source_layouts,
)
from tallyhouse.plans.maintenance.corrections import (
    account_snapshot_upsert,
    restated_balance_refresh,
)
from tallyhouse.plans.maintenance.feed import account_feed_ingest
from tallyhouse.plans.maintenance.history import account_attribute_history
from tallyhouse.plans.maintenance.publishing import publish_period_partitions
from tallyhouse.plans.maintenance.reclose import corrected_month_reclose
from tallyhouse.plans.maintenance.repairs import (
    repaired_account_snapshots,
    rollup_repair_impact,
)
from tallyhouse.plans.maintenance.store import monthly_store_update
from tallyhouse.plans.products.adoption import (
    adoption_cohort_retention,
    approx_trailing_product_holders,
    product_penetration_rates,
)
from tallyhouse.plans.products.baskets import (
    frequent_product_bundles,
    product_pair_affinity,
)
from tallyhouse.plans.products.hierarchy import (
    distinct_product_levels,
    product_hierarchy_totals,
)
from tallyhouse.plans.products.holdings import (
    product_adoption_counts,
    product_adoption_lists,
    products_gained_and_lost,
)
from tallyhouse.plans.products.lookup import (
    normalized_product_lookup,
    product_lookup_coverage,
)
from tallyhouse.plans.quality.exchange_rates import (
    currency_assumption_audit,
    exchange_rate_audit,
)
from tallyhouse.plans.quality.labels import label_spelling_audit
from tallyhouse.plans.quality.loads import source_load_controls
from tallyhouse.plans.quality.periods import missing_period_gaps, period_text_check
from tallyhouse.plans.quality.profiling import (
    approx_balance_percentiles,
    source_column_profile,
)
from tallyhouse.plans.quality.repeats import repeated_snapshot_keys
from tallyhouse.plans.validation.reconciliation import (
    reconcile_deposits,
    reconcile_incoming_volume,
    reconcile_term_loans,
)
from tallyhouse.plans.validation.sampling import validation_sample
from tallyhouse.plans.validation.sheets import (
    customer_scorecard,
    customer_validation_sheet,
)
from tallyhouse.plans.validation.spot_checks import (
    validate_deposit_balances,
    validate_products_held,
    validate_term_loan_balances,
    validate_transaction_running_sum,
)
from tallyhouse.plans.volumes.lateness import incoming_volume_completeness
from tallyhouse.plans.volumes.monthly import (
    incoming_volume_monthly,
    incoming_volume_spikes,
    year_to_date_incoming_volume,
)
from tallyhouse.plans.volumes.reshape import (
    build_wide_transactions,
    unpivot_wide_transactions,
)
from tallyhouse.plans.volumes.trailing import (
    trailing_metric_running_join,
    trailing_metric_total,
)
from tallyhouse.plans.volumes.wide import (
    incoming_volume_like_for_like,
    incoming_volume_mixed_layouts,
    incoming_volume_wide,
)
from tallyhouse.streaming.corrections import stream_corrections_upsert
from tallyhouse.streaming.feed import stream_feed_validation
from tallyhouse.streaming.postings import (
    stream_daily_usd_volume,
    stream_monthly_incoming_volume,
)
from tallyhouse.streaming.snapshots import (
    stream_last_report_balances,
    stream_product_adoption,
)

# A job takes (spark, data_dir); any additional parameters are keyword-only.
Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "balances": (
        customer_rolling_rollup,
        last_report_rollup,
        calendar_year_comparison,
        borrower_linkage_target,
        current_balances_by_currency,
        customer_yoy_by_currency,
        account_metrics_report,
        all_currency_balances,
        trailing_average_balances,
        customer_balance_bridge,
        customer_month_summaries,
        product_category_rollup,
    ),
    "volumes": (
        incoming_volume_monthly,
        incoming_volume_wide,
        incoming_volume_mixed_layouts,
        incoming_volume_like_for_like,
        year_to_date_incoming_volume,
        incoming_volume_spikes,
        incoming_volume_completeness,
        trailing_metric_total,
        trailing_metric_running_join,
        build_wide_transactions,
        unpivot_wide_transactions,
    ),
    "products": (
        product_adoption_lists,
        product_adoption_counts,
        distinct_product_levels,
        normalized_product_lookup,
        product_lookup_coverage,
        product_hierarchy_totals,
        products_gained_and_lost,
        product_penetration_rates,
        adoption_cohort_retention,
        approx_trailing_product_holders,
        product_pair_affinity,
        frequent_product_bundles,
    ),
    "validation": (
        validate_deposit_balances,
        validate_term_loan_balances,
        validate_transaction_running_sum,
        validate_products_held,
        customer_validation_sheet,
        customer_scorecard,
        validation_sample,
        reconcile_deposits,
        reconcile_term_loans,
        reconcile_incoming_volume,
    ),
    "quality": (
        source_column_profile,
        source_load_controls,
        period_text_check,
        repeated_snapshot_keys,
        missing_period_gaps,
        label_spelling_audit,
        exchange_rate_audit,
        currency_assumption_audit,
        approx_balance_percentiles,
    ),
    "deposits": (
        deposit_balance_bridge,
        deposit_growth_fx_split,
        top_depositors,
        deposit_decile_migration,
        branch_balance_report,
        dormant_deposit_accounts,
    ),
    "credit": (
        loan_maturity_ladder,
        risk_class_migration,
        revolving_utilization,
        facility_lead_times,
    ),
    "customers": (
        customer_lifecycle_counts,
        linked_customer_groups,
        ultimate_parent_exposure,
    ),
    "maintenance": (
        month_end_close,
        rollup_backfill,
        account_feed_ingest,
        account_snapshot_upsert,
        restated_balance_refresh,
        corrected_month_reclose,
        monthly_store_update,
        publish_period_partitions,
        account_attribute_history,
        unify_source_layouts,
        clean_flags_and_durations,
        repaired_account_snapshots,
        rollup_repair_impact,
    ),
    "streaming": (
        stream_feed_validation,
        stream_corrections_upsert,
        stream_monthly_incoming_volume,
        stream_daily_usd_volume,
        stream_last_report_balances,
        stream_product_adoption,
    ),
    "models": (
        customer_segments,
        deposit_attrition_scores,
        credit_default_scores,
        next_product_offers,
        incoming_volume_forecast,
        unusual_customer_months,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's default parameters, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
