"""What-if analysis of the business rules under different reporting dates and thresholds."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.rules import DEFAULT_RULES, Rules, churn_risk, loan_risk_band
from tillbook.settings import REPORTING_DATE
from tillbook.sources.tables import store
from tillbook.sources.workspace import output_folder
from tillbook.views.bank import Bank
from tillbook.views.profiles import loan_risk_summary


@dataclass(frozen=True)
class Scenario:
    name: str
    as_of: date
    rules: Rules = DEFAULT_RULES


_CAUTIOUS_RULES = Rules(
    few_transactions=10,
    idle_days=30,
    high_risk_rate=Decimal("8.5"),
    medium_risk_rate=Decimal(6),
    high_value_inflows=Decimal(20_000),
    lead_transactions=25,
)
DEFAULT_SCENARIOS = (
    Scenario("standard", REPORTING_DATE),
    Scenario("cautious", REPORTING_DATE, _CAUTIOUS_RULES),
    Scenario("next_month", month_start(REPORTING_DATE, 1)),
)


def rule_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[Scenario] = DEFAULT_SCENARIOS,
) -> DataFrame:
    """Classify customers under each scenario and flag differences from the first (the baseline).

    The tables are aggregated once, regardless of the number of scenarios. A customer's loan risk
    is the highest across their loan types. The written rows also include the date and thresholds.
    """
    if not scenarios or len({scenario.name for scenario in scenarios}) < len(scenarios):
        raise ValueError("Give at least one scenario, each under a name of its own")
    bank = Bank(spark, data_dir)
    by_customer = loan_risk_summary(bank.loans).groupBy("customer_id")
    rates = by_customer.agg(
        F.max("avg_interest_rate").alias("top_rate"), F.lit(True).alias("borrows")
    )
    results = F.array(
        *[_scenario_result(scenario, scenarios[0]) for scenario in scenarios]
    )
    nested_df = bank.activity_profile.join(rates, "customer_id", "left").select(
        F.inline(results)
    )
    flat_df = nested_df.select("subject.*", "outcome.*", "changed", "settings.*")
    stored_df = store(flat_df, f"{output_folder(spark, output_dir)}/rule_scenarios")
    return stored_df.drop(*nested_df.schema["settings"].dataType.names)


def _scenario_result(scenario: Scenario, baseline: Scenario) -> Column:
    days_idle = _days_idle(scenario).alias("days_since_last_transaction")
    settings = {"as_of": scenario.as_of, **asdict(scenario.rules)}
    return F.struct(
        F.struct(
            F.lit(scenario.name).alias("scenario"), "customer_id", days_idle
        ).alias("subject"),
        _scenario_outcome(scenario).alias("outcome"),
        (_scenario_outcome(scenario) != _scenario_outcome(baseline)).alias("changed"),
        F.struct(*[F.lit(value).alias(name) for name, value in settings.items()]).alias(
            "settings"
        ),
    )


def _scenario_outcome(scenario: Scenario) -> Column:
    rules = scenario.rules
    txn_count = F.col("transactions_count")
    inflows = F.col("total_inflows")
    churn_level = churn_risk(
        F.col("customer_status"),
        txn_count,
        _days_idle(scenario),
        inflows,
        F.col("total_outflows"),
        few_transactions=rules.few_transactions,
        idle_days=rules.idle_days,
    )
    risk_band = loan_risk_band(
        F.col("top_rate"), high=rules.high_risk_rate, medium=rules.medium_risk_rate
    )
    return F.struct(
        churn_level.alias("churn_risk"),
        F.when(F.col("borrows"), risk_band).alias("loan_risk_band"),
        (inflows > rules.high_value_inflows).alias("is_high_value"),
        (F.col("borrows").isNull() & (txn_count >= rules.lead_transactions)).alias(
            "is_loan_lead"
        ),
    )


def _days_idle(scenario: Scenario) -> Column:
    return F.datediff(F.lit(scenario.as_of), "last_transaction_date")
