"""Registry of the checks, reports and models that can be run by name against a built warehouse."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from loanloom.entities import ENTITIES
from loanloom.history import defaults, labels, movements, positions
from loanloom.payments import ledger, losses, reconciliation
from loanloom.plans import datasets, mart, star
from loanloom.quality import consistency, keys, values
from loanloom.reports import (
    borrowers,
    cash_flows,
    estimates,
    identities,
    lending,
    pricing,
    risk,
)
from loanloom.scoring import (
    anomalies,
    challenger,
    coverage,
    evaluation,
    features,
    horizon,
    scorecard,
    segments,
)
from loanloom.sources.warehouse import Warehouse

# Maps each report parameter name to the warehouse table passed in for it.
INPUT_TABLES = {
    **{entity.export: entity.staging_table for entity in ENTITIES},
    "facts": star.FACT_TABLE,
    "customers": star.CUSTOMER_TABLE,
    "branches": star.LOCATION_TABLE,
    "mart": mart.MART_TABLE,
    "training": datasets.TRAINING_TABLE,
    "testing": datasets.TESTING_TABLE,
    "inference": datasets.INFERENCE_TABLE,
    "positions": positions.POSITIONS_TABLE,
    "payments": ledger.PAYMENTS_TABLE,
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        values.uncastable_values,
        values.staging_column_profile,
        keys.duplicate_keys,
        keys.dropped_loans,
        keys.mart_reconciliation,
        consistency.loan_contradictions,
        consistency.default_label_agreement,
        risk.portfolio_at_risk_rollup,
        risk.delinquency_aging,
        risk.default_rate_cube,
        risk.score_age_risk_grid,
        risk.branch_manager_ranking,
        lending.monthly_cohorts,
        lending.active_borrowers_daily,
        cash_flows.scheduled_cash_flows,
        cash_flows.payoff_projection,
        pricing.pricing_outliers,
        pricing.implied_interest_rate,
        borrowers.customer_exposure,
        borrowers.top_borrowers_per_branch,
        borrowers.exposure_concentration,
        borrowers.repeat_borrowing,
        identities.duplicate_borrower_groups,
        estimates.approx_distinct_borrowers,
        estimates.approx_loan_size_quantiles,
        estimates.approx_frequent_borrowers,
        positions.loan_positions,
        positions.extract_mismatches,
        movements.extract_diff,
        movements.balance_movement,
        movements.roll_rates,
        movements.delinquency_spells,
        defaults.vintage_curves,
        defaults.time_to_default,
        labels.fixed_horizon_labels,
        defaults.default_probability_by_bucket,
        reconciliation.cash_reconciliation,
        losses.loss_given_default,
        losses.expected_credit_loss,
        coverage.split_coverage,
        features.feature_information_value,
        features.feature_drift,
        scorecard.default_scorecard_fit,
        scorecard.score_new_loans,
        horizon.fixed_horizon_scorecard,
        evaluation.default_scorecard_evaluation,
        evaluation.scorecard_gains,
        evaluation.label_leakage,
        evaluation.default_model_backtest,
        challenger.default_challenger_model,
        segments.borrower_segments,
        anomalies.unusual_loans,
    )
}


def run_report(
    warehouse: Warehouse, name: str, run_date: date | None = None
) -> DataFrame:
    """Run one of `REPORTS` on the warehouse's stored tables."""
    report = REPORTS[name]
    parameters = inspect.signature(report).parameters
    context = {"warehouse": warehouse, "run_date": run_date or date.today()}
    tables = {
        parameter: warehouse.read(table)
        for parameter, table in INPUT_TABLES.items()
        if parameter in parameters
    }
    return report(
        **tables,
        **{
            parameter: value
            for parameter, value in context.items()
            if parameter in parameters
        }
    )
