"""Iterative loan calculations with no closed-form solution, vectorized over Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loanloom.functions.expressions import ColumnOrName, as_column

_BISECTION_ITERATIONS = 64
# Converts an annual rate in basis points to a monthly fraction.
_MONTHLY_RATE_DIVISOR = 12 * 100 * 100


def implied_monthly_factor(
    amount: ColumnOrName, installment: ColumnOrName, months: ColumnOrName
) -> Column:
    """Solve for the monthly factor (1 + rate) that discounts `months` installments to `amount`. Inputs must be positive."""
    arguments = (
        as_column(column).cast("double") for column in (amount, installment, months)
    )
    return arrow_udf(_solve_factor, "double")(*arguments)


def _solve_factor(
    amount: pa.Array, installment: pa.Array, months: pa.Array
) -> pa.Array:
    """Bisect on the logarithm of the factor, which stays well conditioned for any term and any rate."""
    annuity_factor = amount.to_numpy() / installment.to_numpy()
    term = months.to_numpy()
    # Bracket the root with the two extremes: all installments due in the first month, or all in the last.
    log_bound = np.log(term / annuity_factor)
    low = np.minimum(log_bound, log_bound / term)
    high = np.maximum(log_bound, log_bound / term)
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(_BISECTION_ITERATIONS):
            mid = (low + high) / 2
            too_low = -np.expm1(-term * mid) / np.expm1(mid) > annuity_factor
            low, high = np.where(too_low, mid, low), np.where(too_low, high, mid)
    return pa.array(np.exp((low + high) / 2))


def amortize(
    balance: ColumnOrName,
    installment: ColumnOrName,
    annual_rate_pct: ColumnOrName,
    horizon: int,
) -> Column:
    """Amortize a loan month by month, rounding each month's interest half up to cents.

    Balance and installment must be positive and the rate must be non-negative. Returns a struct of `months`,
    `interest_cents` and `last_payment_cents`, or null if the loan is not repaid within `horizon` months.
    """

    def amortize_batch(
        balances: pa.Array, payments: pa.Array, rates_bps: pa.Array
    ) -> pa.Array:
        return _simulate_amortization(
            balances.to_numpy(), payments.to_numpy(), rates_bps.to_numpy(), horizon
        )

    scaled_inputs = (
        (as_column(column) * 100).cast("long")
        for column in (balance, installment, annual_rate_pct)
    )
    return arrow_udf(
        amortize_batch, "months int, interest_cents long, last_payment_cents long"
    )(*scaled_inputs)


def _simulate_amortization(
    balance: np.ndarray, payment: np.ndarray, rate_bps: np.ndarray, horizon: int
) -> pa.Array:
    months = np.zeros(len(balance), np.int32)
    total_interest = np.zeros_like(balance)
    last_payment = np.zeros_like(balance)
    indices = np.arange(len(balance))
    for month in range(1, horizon + 1):
        interest = (
            balance * rate_bps + _MONTHLY_RATE_DIVISOR // 2
        ) // _MONTHLY_RATE_DIVISOR
        total_interest[indices] += interest
        balance = balance + interest
        repaid = balance <= payment
        months[indices[repaid]] = month
        last_payment[indices[repaid]] = balance[repaid]
        # A loan whose installment does not exceed its interest never amortizes.
        active = ~repaid & (interest < payment)
        if not active.any():
            break
        indices = indices[active]
        balance = (balance - payment)[active]
        payment = payment[active]
        rate_bps = rate_bps[active]
    names = ["months", "interest_cents", "last_payment_cents"]
    return pa.StructArray.from_arrays(
        [months, total_interest, last_payment], names=names, mask=pa.array(months == 0)
    )
