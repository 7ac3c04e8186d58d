"""Rank loans by anomaly score for audit and fraud review.

The model keeps one histogram per feature and peer group, following the histogram-based outlier score (HBOS; Goldstein
and Dengel, 2012). A feature's score (`surprise`) is the log ratio of the most frequent bin's count to that of the
loan's bin, and a loan's score is the sum over its features. Training takes one counting pass and needs no labels, and
every score comes with a reason that an auditor can check.

Loans in small peer groups would never look anomalous, so each histogram is smoothed toward the portfolio-wide
distribution. Rare products, rare branches and unmatched customer or branch ids are also scored as separate features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.dates import completed_years, month_number
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import join_group_results, lookup_join
from loanloom.operators.lineage import checkpoint, materialize
from loanloom.operators.ordered import OrderedGroups, sum_before
from loanloom.sources.warehouse import Warehouse

ANOMALY_BASELINE_TABLE = "models.usual_loans"

# Pseudo-count added to each peer group, spread across bins according to the portfolio-wide distribution.
_PRIOR_LOANS = 20


def _band(value: str, width: float) -> str:
    return f"floor(({value}) / {width}) * {width}"


def _log2_band(value: str) -> str:
    return f"IF({value} <= 0, -1, bigint(pow(2, floor(log2({value})))))"


# Amortizing installment for the loan's amount, term and stated interest rate.
_EXPECTED_INSTALLMENT = "try_divide(loan_amount * interest_rate / 1200, 1 - pow(1 + interest_rate / 1200, -term_months))"

# Feature name -> (peer group column, bin expression).
ANOMALY_FEATURES = {
    "amount_for_product": ("loan_product", _log2_band("loan_amount")),
    "amount_for_income": ("income_bracket", _log2_band("loan_amount")),
    "amount_for_branch": ("branch_id", _log2_band("loan_amount")),
    "rate_for_product": ("loan_product", _band("interest_rate", 2)),
    "term_for_product": ("loan_product", _log2_band("term_months")),
    "installment_against_terms": (
        "loan_product",
        _band(f"try_divide(installment_amount, {_EXPECTED_INSTALLMENT}) + 0.05", 0.1),
    ),
    "balance_above_amount": ("loan_product", "outstanding_balance > loan_amount"),
    "age_for_employment": ("employment_status", _band("age", 10)),
    "score_for_product": ("loan_product", _band("credit_score", 100)),
    "product_for_branch": ("branch_id", "nullif(loan_product, '')"),
    "before_branch_opened": ("branch_type", "disbursement_date < opened_date"),
    "rare_product": ("NULL", "nullif(loan_product, '')"),
    "rare_branch": ("NULL", "nullif(branch_id, '')"),
    "unknown_borrower": (
        "NULL",
        "IF(customer_id != '', known_customer_id IS NULL, NULL)",
    ),
    "unknown_branch": ("NULL", "IF(branch_id != '', known_branch_id IS NULL, NULL)"),
}

_FEATURE_NAMES_SQL = f"array{tuple(ANOMALY_FEATURES)}"
_LOAN_TERM_COLUMNS = (
    "loan_amount",
    "interest_rate",
    "installment_amount",
    "outstanding_balance",
)
_REPORT_COLUMNS = ("loan_id", "customer_id", "branch_id", "loan_product", "loan_amount")


def unusual_loans(
    warehouse: Warehouse, facts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return one row per loan id with its anomaly `score`, 1-based `unusual_rank` and top contributing feature.

    Also writes the histograms to the warehouse. Missing values do not contribute to the score, but unmatched ids do.
    """
    profiles = checkpoint(
        _build_loan_profiles(facts, customers, branches).select(
            *_REPORT_COLUMNS, *_feature_columns()
        )
    )
    stack_args = ", ".join(
        f"{index}, {name}.peers, {name}.bin"
        for index, name in enumerate(ANOMALY_FEATURES)
    )
    feature_bins = profiles.selectExpr(
        *_REPORT_COLUMNS,
        f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait_no, peers, bin)",
    )
    baseline = warehouse.replace(
        ANOMALY_BASELINE_TABLE, _build_histograms(feature_bins)
    )
    # Fixed-point integers make the sum order-independent and let the feature index be packed into the max() value.
    scaled_score = "bigint(surprise * 1e6)"
    scored = (
        lookup_join(feature_bins, baseline, ["trait_no", "peers", "bin"], "left")
        .groupBy(*_REPORT_COLUMNS)
        .agg(
            *aliased_columns(
                usualness=f"-coalesce(sum({scaled_score}), 0)",
                top=f"max({scaled_score} * {len(ANOMALY_FEATURES)} + trait_no)",
            )
        )
        .selectExpr("*", "0 AS whole_book")
    )
    ranked = (
        OrderedGroups.of(scored, ["whole_book"], ["usualness", "loan_id"])
        .look(ahead=sum_before("1"))
        .rows()
    )
    reason = f"IF(usualness < 0, {_FEATURE_NAMES_SQL}[int(top % {len(ANOMALY_FEATURES)})], NULL)"
    return ranked.select(
        *_REPORT_COLUMNS,
        *aliased_columns(
            score="abs(usualness) / 1e6", unusual_rank="ahead + 1", main_reason=reason
        ),
    )


def _build_loan_profiles(
    facts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Join each loan to its borrower and branch, deduplicating every input by id with each column's maximum."""

    def deduplicate(df: DataFrame, key: str, *columns: str) -> DataFrame:
        max_exprs = {column: f"max({column})" for column in columns}
        return df.groupBy(key).agg(
            *aliased_columns(**max_exprs, **{f"known_{key}": "true"})
        )

    date_columns = ("disbursement_date", "maturity_date")
    loans = deduplicate(
        facts,
        "loan_id",
        "customer_id",
        "branch_id",
        "loan_product",
        *date_columns,
        *_LOAN_TERM_COLUMNS,
    )
    unique_customers = deduplicate(
        customers,
        "customer_id",
        "dob",
        "employment_status",
        "income_bracket",
        "credit_score",
    )
    loans = lookup_join(loans, unique_customers, "customer_id", "left")
    unique_branches = deduplicate(branches, "branch_id", "branch_type", "opened_date")
    loans = lookup_join(loans, unique_branches, "branch_id", "left")
    term_months = (
        f"{month_number('maturity_date')} - {month_number('disbursement_date')}"
    )
    return loans.select(
        "*",
        *aliased_columns(
            term_months=term_months, age=completed_years("dob", "disbursement_date")
        ),
    )


def _feature_columns() -> list[Column]:
    struct_template = "struct(lower(coalesce({}, '')) AS peers, string({}) AS bin)"
    return aliased_columns(
        **{
            name: struct_template.format(peer_column, bin_expr)
            for name, (peer_column, bin_expr) in ANOMALY_FEATURES.items()
        }
    )


def _build_histograms(feature_bins: DataFrame) -> DataFrame:
    bin_counts = (
        feature_bins.where("bin IS NOT NULL")
        .groupBy("trait_no", "peers", "bin")
        .agg(*aliased_columns(loans="count(*)"))
    )
    bin_counts = materialize(bin_counts)
    portfolio_counts = bin_counts.groupBy("trait_no", "bin").agg(
        *aliased_columns(in_book="sum(loans)")
    )
    feature_stats = portfolio_counts.groupBy("trait_no").agg(
        *aliased_columns(book_loans="sum(in_book)", commonest="max(in_book)")
    )
    prior = portfolio_counts.join(broadcast(feature_stats), "trait_no").select(
        "trait_no",
        "bin",
        *aliased_columns(
            prior=f"{_PRIOR_LOANS} * in_book / book_loans",
            most_prior=f"{_PRIOR_LOANS} * commonest / book_loans",
        ),
    )
    counts_with_prior = lookup_join(bin_counts, materialize(prior), ["trait_no", "bin"])
    max_counts = counts_with_prior.groupBy("trait_no", "peers").agg(
        *aliased_columns(tallest="max(greatest(loans + prior, most_prior))")
    )
    score_columns = aliased_columns(
        trait=f"{_FEATURE_NAMES_SQL}[trait_no]",
        surprise="ln(tallest / (loans + prior))",
    )
    return join_group_results(
        counts_with_prior, max_counts, ["trait_no", "peers"]
    ).select(*bin_counts.columns, *score_columns)
