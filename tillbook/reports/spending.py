"""Customer spending reports: top merchant categories and overspending streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, safe_divide, total
from tillbook.functions.rules import is_outgoing
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.views.activity import customer_activity, customer_months, account_owners

STREAK_MONTHS = 3
TOP_CATEGORIES = 3


def overspending_streaks(
    accounts: DataFrame, transactions: DataFrame, min_months: int = STREAK_MONTHS
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months in which outflows exceed inflows."""
    dated_transactions = transactions.filter(F.col("transaction_date").isNotNull())
    overspent_months = (
        customer_months(dated_transactions, account_owners(accounts))
        .withColumn("shortfall", coalesce_zero("outflows") - coalesce_zero("inflows"))
        .filter(F.col("shortfall") > 0)
    )
    repartitioned = ShuffleParallelism.of(dated_transactions).by(
        overspent_months, "customer_id"
    )
    # Gaps and islands: subtracting the row number gives consecutive months the same group key.
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("transaction_month")
    )
    return (
        repartitioned.withColumn(
            "streak", F.add_months("transaction_month", -row_number)
        )
        .groupBy("customer_id", "streak")
        .agg(
            F.min("transaction_month").alias("first_month"),
            F.max("transaction_month").alias("last_month"),
            F.count("*").cast("int").alias("months_count"),
            total("shortfall").alias("shortfall"),
        )
        .filter(F.col("months_count") >= min_months)
        .drop("streak")
    )


def top_spending_categories(
    accounts: DataFrame, transactions: DataFrame, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each customer's `top_n` lowercased merchant categories by outflows, with their shares."""
    outgoing = transactions.filter(is_outgoing() & F.col("amount").isNotNull())
    normalized = outgoing.withColumn("merchant_category", F.lower("merchant_category"))
    category_totals = customer_activity(normalized, accounts, "merchant_category")

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("volume"), "merchant_category"
    )
    customer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_totals.select(
        "customer_id",
        F.row_number().over(rank_window).alias("category_position"),
        "merchant_category",
        F.col("volume").alias("outflows"),
        safe_divide("volume", F.sum("volume").over(customer_window)).alias(
            "outflow_share"
        ),
    ).filter(F.col("category_position") <= top_n)
