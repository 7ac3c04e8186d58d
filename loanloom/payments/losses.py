"""Loss given default (LGD) and expected credit loss (ECL) provisions for open loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, product

from loanloom.functions.dates import month_number
from loanloom.functions.expressions import aliased_columns, safe_divide, total
from loanloom.functions.risk import IN_DEFAULT, IS_LATE, bucket_name
from loanloom.history.defaults import default_probability_by_bucket
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import union_by_name
from loanloom.sources.warehouse import Warehouse

PROVISIONS_TABLE = "analytics.loan_provisions"
STAGE_TOTALS_TABLE = "analytics.provisions_by_stage"


def loss_given_default(positions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the default count, exposure at default, recovered amount and loss given default (`lgd`) per product.

    As in a survival curve, the recovery rate for each month after default uses only the loans observed for that long.
    This prevents recent defaults, which are still in collection, from inflating the loss estimate.
    """
    # A loan's unrecovered exposure counts from its first to its last observed month, and decreases with each recovery.
    exposure_changes_expr = """inline(array(
        (month AS month, recovered AS recovered, 0 AS change),
        (month + 1 AS month, 0 AS recovered, opened - recovered AS change),
        (int(observed) + 1 AS month, 0 AS recovered, recovered - opened AS change)))"""
    recoveries = materialize(_aggregate_recoveries(positions, payments))
    unrecovered_expr = "sum(change) OVER (PARTITION BY loan_product ORDER BY month)"
    monthly_rates = (
        recoveries.selectExpr("loan_product", exposure_changes_expr)
        .groupBy("loan_product", "month")
        .agg(*aliased_columns(recovered="sum(recovered)", change="sum(change)"))
        .select(
            "loan_product",
            *aliased_columns(
                left=f"1 - coalesce({safe_divide('recovered', unrecovered_expr)}, 0)"
            ),
        )
    )
    agg_exprs = aliased_columns(
        defaults="sum(defaults)", exposure=total("opened"), recovered=total("recovered")
    )
    return (
        union_by_name([recoveries, monthly_rates])
        .groupBy("loan_product")
        .agg(*agg_exprs, product("left").alias("lgd"))
    )


def expected_credit_loss(
    warehouse: Warehouse, facts: DataFrame, positions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Overwrite and return the provisions for all loans with an outstanding balance, and write the totals per stage.

    A provision is exposure * probability of default (PD) * LGD. Stage 1 uses the 12-month PD, stage 2 (from 30 days past
    due) uses the lifetime PD, and stage 3 is in default. Products without history fall back to the weighted mean of the
    other products. Duplicate loan rows are merged by taking the maximum of each column.
    """
    positions = materialize(
        positions.drop("customer_id", "branch_id", "disbursement_date", "loan_amount")
    )
    pd_expr = "least(IF(bucket = 'par_60', pd_lifetime, pd_12), 1D)"
    default_probabilities = default_probability_by_bucket(positions)
    product_pds = materialize(
        default_probabilities.select(
            "bucket",
            "moves",
            *aliased_columns(product="struct(loan_product)", own=pd_expr),
        )
    )
    mean_pd_by_bucket = product_pds.groupBy("bucket").agg(
        *aliased_columns(mean="sum(own * moves) / sum(moves)")
    )
    lgd_by_product = materialize(loss_given_default(positions, payments))
    mean_lgd = lgd_by_product.selectExpr(
        safe_divide("sum(lgd * exposure)", "sum(exposure)")
    ).first()[0]

    dedup_aggs = {
        name: f"max({name})" for name in ("branch_id", "loan_product", "days_late")
    }
    loans = (
        facts.groupBy("loan_id")
        .agg(*aliased_columns(**dedup_aggs, exposure="max(outstanding_balance)"))
        .where("exposure > 0")
    )
    loans = loans.select(
        "*",
        *aliased_columns(
            product="struct(loan_product)", bucket=bucket_name("coalesce(days_late, 0)")
        ),
    )
    enriched = lookup_join(loans, product_pds, ["product", "bucket"], "left").join(
        broadcast(mean_pd_by_bucket), "bucket", "left"
    )
    enriched = lookup_join(
        enriched,
        lgd_by_product.select("lgd", *aliased_columns(product="struct(loan_product)")),
        "product",
        "left",
        loans,
    )
    provisions = enriched.select(
        *("loan_id", "branch_id", "loan_product"),
        *aliased_columns(
            stage="CASE bucket WHEN 'par_90' THEN 3 WHEN 'par_60' THEN 2 ELSE 1 END"
        ),
        "exposure",
        *aliased_columns(pd="IF(bucket = 'par_90', 1D, coalesce(own, mean))"),
        coalesce("lgd", lit(mean_lgd)).alias("lgd"),
    )
    stored_provisions = warehouse.replace(
        PROVISIONS_TABLE,
        provisions.select("*", *aliased_columns(provision="exposure * pd * lgd")),
    )
    stage_aggs = aliased_columns(
        loans="count(*)",
        exposure=total("exposure"),
        provision="sum(provision)",
        loans_without_provision="count_if(provision IS NULL)",
    )
    warehouse.replace(
        STAGE_TOTALS_TABLE, stored_provisions.groupBy("stage").agg(*stage_aggs)
    )
    return stored_provisions


def _aggregate_recoveries(positions: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate recoveries on defaulted loans by product, months `observed`, and `month` since default.

    Month 0 is the month of default and holds the default count (`defaults`) and the exposure at default (`opened`).
    """
    extract_month = month_number("extract_date")
    last_month = positions.selectExpr(f"max({extract_month})").first()[0]
    default_event_expr = (
        "struct(extract_date, outstanding_balance AS exposure, loan_product)"
    )
    events = [
        positions.select(
            "loan_id",
            *aliased_columns(
                at=extract_month,
                default=f"IF({IN_DEFAULT} AND outstanding_balance > 0, {default_event_expr}, NULL)",
                cured=f"NOT {IS_LATE}",
            ),
        ),
        payments.where("entry_type != 'write_off'").select(
            "loan_id", "amount", *aliased_columns(at=month_number("paid_on"))
        ),
    ]
    # Pre-aggregate to one row per loan and month to bound the size of the window partitions.
    loan_months = (
        union_by_name(events)
        .where(col("at") <= lit(last_month))
        .groupBy("loan_id", "at")
        .agg(
            *aliased_columns(
                default="min(`default`)", cured="bool_or(cured)", cash=total("amount")
            )
        )
        .selectExpr(
            "loan_id",
            "at",
            "cured",
            "cash",
            "min(`default`) OVER (PARTITION BY loan_id) AS first",
        )
        .selectExpr("*", "first.*")
        .withColumns(
            {
                "month": expr(f"at - {extract_month}"),
                "observed": lit(last_month) - expr(extract_month),
            }
        )
        .where("month >= 0")
    )
    collected = "CASE WHEN month = 0 THEN 0 WHEN cured THEN exposure ELSE cash END"
    running_total = f"sum({collected}) OVER (PARTITION BY loan_id ORDER BY month)"
    agg_exprs = aliased_columns(
        defaults="count_if(month = 0)",
        opened=total("exposure", "month = 0"),
        recovered=total("recovered"),
    )
    return (
        loan_months.select(
            "*",
            *aliased_columns(
                recovered=f"least({running_total}, exposure) - least({running_total} - {collected}, exposure)"
            ),
        )
        .groupBy("loan_product", "observed", "month")
        .agg(*agg_exprs)
    )
