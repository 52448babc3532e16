"""Jobs that classify expenses by rule and aggregate spend against budgets. No model is required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
)

from pennytrail.functions.clock import format_month
from pennytrail.functions.money import budget_percentage
from pennytrail.functions.relational import named
from pennytrail.operators import analysis, features, patterns, ranking, summaries
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import inputs
from pennytrail.plans.books import LedgerCatalog
from pennytrail.schema import ACCOUNT_KEY, DEFAULT_BUDGET, LINE_KEY, SPEND_COLUMNS

__all__ = [
    "approx_classify_patterns",
    "approx_micro_name_reach",
    "approx_pooled_thresholds",
    "budget_sensitivity",
    "category_counts",
    "classified_report",
    "classify_patterns",
    "classify_pooled",
    "current_spend_summary",
    "history_effect",
    "monthly_spend_summary",
    "pattern_thresholds",
    "single_ledger_report",
    "single_ledger_summary",
    "spend_summary",
    "top_micro_expenses",
]

TRIAL_BUDGETS = (50, 350, 400, 450, 500, 1000)

# HyperLogLog distinct counts use 2 ** 13 registers, for a standard error of about 1%.
DISTINCT_SKETCH_BITS = 13


def pattern_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each account's nine exact thresholds for micro, primary and extraordinary spend."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return patterns.threshold_table(inputs.history_features(catalog))


def classify_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each historical expense, and include the matched rule and its input values."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    classified_df = inputs.classified_history(catalog).rows
    return classified_df.select(
        *LINE_KEY, *patterns.RULE_INPUTS, "rule_no", "category"
    ).fillna(0.0, list(patterns.RULE_INPUTS))


def category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count historical expenses per account and category, ranked by descending count."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return summaries.category_counts(inputs.classified_history(catalog))


def spend_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each account's historical spend by category, with micro spend as a share of budget."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    totals_df = summaries.spend_by_category(inputs.classified_history(catalog))
    return totals_df.select(*ACCOUNT_KEY, "budget", *SPEND_COLUMNS, "micro_pct")


def monthly_spend_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute `spend_summary` per month, grouping rows without a date under `undated`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    by_month = inputs.classified_history(catalog).with_columns(
        txn_month=coalesce(format_month("txn_month"), lit("undated"))
    )
    return summaries.spend_by_category(by_month, ["txn_month"]).drop("budget")


def budget_sensitivity(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[float] = TRIAL_BUDGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute how each account's categories and totals change under alternative budgets."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    trials = patterns.classify_under_budgets(inputs.history_features(catalog), budgets)
    n_changed = count_if(col("category") != col("own_category")).alias("n_changed")
    return summaries.spend_by_category(trials, ["trial_budget"], [n_changed]).select(
        *ACCOUNT_KEY, "trial_budget", "n_changed", *SPEND_COLUMNS, "micro_pct"
    )


def top_micro_expenses(
    spark: SparkSession, data_dir: str, top: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Return each account's top micro expense names by total spend."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return summaries.top_micro_expenses(inputs.classified_history(catalog), top).select(
        *ACCOUNT_KEY, "rank_no", "expense_name", "n_rows", "n_months", "micro_spend"
    )


def classify_pooled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify all accounts' expenses using one shared set of exact thresholds."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    pooled = inputs.history_features(catalog).pooled(*LINE_KEY, *patterns.RULE_INPUTS)
    return patterns.classify(pooled).rows.select(*LINE_KEY, "rule_no", "category")


def single_ledger_summary(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    output_dir: str | None = None,
) -> DataFrame:
    """Count rows and sum spend per category, treating all history as one ledger with one budget."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    ledger = Ledgers.of(catalog.history(), keys=())
    spend = coalesce(F.sum("amount"), lit(0.0))
    return (
        patterns.classify(
            features.build_from_raw(ledger, budget).select(
                "budget", *patterns.RULE_INPUTS
            )
        )
        .aggregate(
            ["category"],
            count("*").alias("n_rows"),
            spend.alias("spend"),
            budget_percentage(spend, F.max("budget")).alias("spend_pct"),
        )
        .rows
    )


def classified_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each open expense's category, classified together with the account's history."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    open_rows = analysis.open_rows(inputs.classified_ledgers(catalog))
    return summaries.report(open_rows.rows, LINE_KEY)


def single_ledger_report(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    output_dir: str | None = None,
) -> DataFrame:
    """Build `classified_report`, treating all accounts as one ledger with one budget."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    classified = analysis.classify_jointly(
        inputs.both_ledgers(catalog), budget, keys=()
    )
    return summaries.report(analysis.open_rows(classified).rows, ["line_id"])


def current_spend_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each account's open ledger spend by category, with micro spend as a share of budget."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return analysis.open_totals(inputs.classified_ledgers(catalog)).drop("n_expenses")


def history_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the categories of each account's open expenses with and without its history."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return analysis.history_effect(inputs.classified_ledgers(catalog))


def approx_classify_patterns(
    spark: SparkSession,
    data_dir: str,
    exact_rows: int = 2000,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify historical expenses, approximating thresholds for ledgers over `exact_rows` rows."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    history = Ledgers.of(catalog.history(), task_rows=exact_rows)
    ledgers = features.build_from_raw(history, catalog.budgets()).branch(
        lambda regular_df: regular_df.withColumn("large_ledger", lit(False)),
        lambda oversized_df: oversized_df.withColumn("large_ledger", lit(True)),
    )
    classified_df = patterns.apply_rules(
        patterns.with_thresholds(ledgers, estimate=True).rows
    )
    thresholds = array(*patterns.THRESHOLDS).alias("thresholds")
    return classified_df.select(
        *LINE_KEY, "large_ledger", thresholds, "rule_no", "category"
    )


def approx_pooled_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the nine thresholds across all accounts, per month and for the period `all`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    periods = explode(array(lit("all"), format_month("txn_month")))
    df = inputs.history_features(catalog).rows.withColumn("period", periods)
    df = df.where(isnotnull("period"))
    percentiles_df = ranking.sketched_percentiles(
        df, ["period"], patterns.required_percentiles()
    )
    return percentiles_df.select(
        "period", "n_rows", *named(patterns.threshold_columns())
    )


def approx_micro_name_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct account count and median amount for each micro expense name."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    account_sketch = hll_sketch_agg("account_id", DISTINCT_SKETCH_BITS)
    return (
        summaries.filter_named_micro_expenses(inputs.classified_history(catalog))
        .rows.groupBy("expense_name")
        .agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("micro_spend"),
            hll_sketch_estimate(account_sketch).alias("n_accounts"),
            percentile_approx("amount", 0.5, 1000).alias("median_amount"),
        )
    )
