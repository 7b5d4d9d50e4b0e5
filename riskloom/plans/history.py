"""Aggregate credit history to the loan and applicant levels.

applications
    bureau                    by sk_id_curr
        bureau_balance            by sk_id_bureau
    previous_application      by sk_id_curr
        pos_cash_balance          by sk_id_prev
        installments_payments     by sk_id_prev
        credit_card_balance       by sk_id_prev

A history row joins to an applicant only through its loan; its own sk_id_curr is unreliable and ignored.
The widest results store their statistics in packed columns, ordered by name. To get one named column
per statistic, pass ``pack=False`` or use ``riskloom.functions.packed.unpack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_as_null, numeric_columns
from riskloom.functions.packed import unpack
from riskloom.functions.scalar import replace_non_finite, flag, ratio
from riskloom.operators import statistics as stat
from riskloom.operators.hierarchy import (
    TableNode,
    flatten,
    build_relationship_report,
    prune_orphan_rows,
    aggregate_hierarchy,
)
from riskloom.operators.lineage import checkpoint
from riskloom.operators.rollup import Rollup
from riskloom.plans.tables import (
    APPLICANT_KEY,
    BUREAU_KEY,
    HISTORY_TABLES,
    PREVIOUS_LOAN_KEY,
    load_applications,
    open_catalog,
    store_sides,
)
from riskloom.session import map_concurrently
from riskloom.sources.catalog import Catalog
from riskloom.sources.folders import new_shared_path

PAYMENT_COLUMNS = (
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)
PAYMENT_BEHAVIOUR = {
    "overdue_days": (stat.MAX, stat.MEAN, stat.SUM, stat.STD),
    "payment_ratio": (stat.MIN, stat.MEAN, stat.SUM),
    "is_overdue": (stat.SUM, stat.MEAN, stat.COUNT),
}


def with_payment_behaviour(
    payments: DataFrame, late_is_positive: bool = False
) -> DataFrame:
    """Add ``overdue_days``, ``payment_ratio`` and ``is_overdue`` to each payment.

    The scoring models expect ``overdue_days`` to be the due day minus the payment day, so ``is_overdue``
    flags *early* payments by default. ``late_is_positive`` reverses the sign so that it flags late payments.
    """
    due_day, payment_day, amount_due, amount_paid = (
        replace_non_finite(F.col(name)) for name in PAYMENT_COLUMNS
    )
    overdue_days = payment_day - due_day if late_is_positive else due_day - payment_day
    return payments.withColumns(
        {
            "overdue_days": overdue_days,
            "payment_ratio": ratio(amount_paid, amount_due),
            "is_overdue": flag(overdue_days > 0),
        }
    )


def bureau_balance_branch(balances: DataFrame) -> TableNode:
    """Build the node for the monthly balances of loans at other lenders."""
    return TableNode("bureau_balance", balances, Rollup(BUREAU_KEY, "bureau_balance"))


def bureau_branch(bureau_loans: DataFrame, balances: DataFrame) -> TableNode:
    """Build the node for loans at other lenders, with their monthly balances as a child."""
    return TableNode(
        "bureau",
        bureau_loans,
        Rollup(APPLICANT_KEY, "bureau"),
        [bureau_balance_branch(balances)],
    )


def statement_branch(catalog: Catalog, table_name: str) -> TableNode:
    """Build the node for a table of monthly loan or credit card statements."""
    return TableNode(
        table_name,
        catalog[table_name],
        Rollup(PREVIOUS_LOAN_KEY, table_name, ignore=[APPLICANT_KEY]),
    )


def installments_branch(catalog: Catalog) -> TableNode:
    """Build the payments node, with standard aggregates of the source columns plus payment behaviour aggregates."""
    payments = catalog["installments_payments"]
    measures = numeric_columns(payments, exclude=[PREVIOUS_LOAN_KEY, APPLICANT_KEY])
    rollup = Rollup(
        PREVIOUS_LOAN_KEY,
        "installments",
        numeric=measures,
        custom=PAYMENT_BEHAVIOUR,
        ignore=[APPLICANT_KEY],
    )
    return TableNode("installments_payments", with_payment_behaviour(payments), rollup)


def previous_branch(catalog: Catalog) -> TableNode:
    """Build the node for previous applications at this lender, with its three child tables."""
    children = [
        statement_branch(catalog, "pos_cash_balance"),
        installments_branch(catalog),
        statement_branch(catalog, "credit_card_balance"),
    ]
    return TableNode(
        "previous_application",
        catalog["previous_application"],
        Rollup(APPLICANT_KEY, "previous"),
        children,
    )


def history_branches(catalog: Catalog) -> list[TableNode]:
    """Build the child nodes of the applications table."""
    tables = catalog.load(HISTORY_TABLES)
    return [
        bureau_branch(tables["bureau"], tables["bureau_balance"]),
        previous_branch(catalog),
    ]


def with_history(applications: DataFrame, catalog: Catalog) -> DataFrame:
    """Join all history aggregates to the applications as two packed columns."""
    return flatten(applications, history_branches(catalog), pack=True)


def with_filtered_history(applications: DataFrame, catalog: Catalog) -> DataFrame:
    """Like ``with_history``, but filter the history to the given applicants first. Intended for small subsets."""
    branches = map_concurrently(
        catalog.spark,
        lambda branch: prune_orphan_rows(branch, applications),
        history_branches(catalog),
    )
    return flatten(applications, branches, pack=True)


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly balances of each loan held at another lender."""
    return aggregate_hierarchy(
        bureau_balance_branch(open_catalog(spark, data_dir)["bureau_balance"])
    )


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly balances of each point-of-sale or cash loan."""
    return aggregate_hierarchy(
        statement_branch(open_catalog(spark, data_dir), "pos_cash_balance")
    )


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly statements of each credit card."""
    return aggregate_hierarchy(
        statement_branch(open_catalog(spark, data_dir), "credit_card_balance")
    )


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installments and payment behaviour per loan."""
    return aggregate_hierarchy(installments_branch(open_catalog(spark, data_dir)))


def bureau_rollup(spark: SparkSession, data_dir: str, pack: bool = True) -> DataFrame:
    """Roll up loans at other lenders and their monthly balance aggregates per applicant."""
    catalog = open_catalog(spark, data_dir)
    return aggregate_hierarchy(
        bureau_branch(catalog["bureau"], catalog["bureau_balance"]), pack
    )


def previous_loans_enriched(
    spark: SparkSession, data_dir: str, pack: bool = True
) -> DataFrame:
    """Join the balance, payment and credit card aggregates to each previous application."""
    previous_node = previous_branch(open_catalog(spark, data_dir))
    loans = flatten(nan_as_null(previous_node.table), previous_node.children, pack)
    column_renames = {
        "pos_cash_balance_summary": "pos_cash_summary",
        "credit_card_balance_summary": "credit_card_summary",
    }
    return loans.withColumnsRenamed(column_renames)


def previous_rollup(spark: SparkSession, data_dir: str, pack: bool = True) -> DataFrame:
    """Roll up previous applications and their child table aggregates per applicant."""
    return aggregate_hierarchy(previous_branch(open_catalog(spark, data_dir)), pack)


def applicant_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pack: bool = True
) -> DataFrame:
    """Flatten the full history to one row per application and write it unpacked to ``applicant_history``."""
    catalog = open_catalog(spark, data_dir)
    packed_df = checkpoint(with_history(load_applications(catalog), catalog))
    unpacked_df = store_sides(
        unpack(packed_df),
        f"{output_dir or new_shared_path(spark, 'history')}/applicant_history",
    )
    return packed_df if pack else unpacked_df


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key in the history, count the rows dropped by flattening and the parents with no child rows."""
    catalog = open_catalog(spark, data_dir)
    return build_relationship_report(
        load_applications(catalog), history_branches(catalog)
    )


def payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's timing and payment ratio. ``is_overdue`` flags early payments, ``is_late`` late ones."""
    payments = with_payment_behaviour(
        open_catalog(spark, data_dir)["installments_payments"]
    )
    is_late = flag(F.col("overdue_days") < 0).alias("is_late")
    return payments.select(
        PREVIOUS_LOAN_KEY, "num_instalment_number", *PAYMENT_BEHAVIOUR, is_late
    )


def late_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days late and late payment rates per applicant, weighting each loan equally."""
    catalog = open_catalog(spark, data_dir)
    payments = with_payment_behaviour(
        catalog["installments_payments"], late_is_positive=True
    )
    loan_stats = payments.groupBy(PREVIOUS_LOAN_KEY).agg(
        F.count("*").alias("payments"),
        F.sum("is_overdue").alias("late"),
        F.avg("is_overdue").alias("late_share"),
        F.max("overdue_days").alias("worst_days"),
        F.avg("overdue_days").alias("mean_days"),
    )
    applicant_loans = loan_stats.join(
        catalog["previous_application"].select(PREVIOUS_LOAN_KEY, APPLICANT_KEY),
        PREVIOUS_LOAN_KEY,
    )
    return applicant_loans.groupBy(APPLICANT_KEY).agg(
        F.count("*").alias("n_loans"),
        F.sum("payments").alias("n_payments"),
        F.sum("late").alias("n_late"),
        F.max("worst_days").alias("days_late_max"),
        F.avg("mean_days").alias("days_late_mean"),
        F.avg("late_share").alias("late_share_mean"),
        F.max("late_share").alias("late_share_max"),
    )


def count_only_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the numeric payment columns as categorical and compute counts and distinct counts per loan."""
    payments = open_catalog(spark, data_dir)["installments_payments"]
    measures = [
        name
        for name in payments.columns
        if name not in (PREVIOUS_LOAN_KEY, APPLICANT_KEY)
    ]
    return Rollup(
        PREVIOUS_LOAN_KEY, "installments", numeric=[], categorical=measures
    ).apply(payments)


def custom_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each credit card's balance and drawings using statistics that are robust to outliers."""
    robust_statistics = (stat.MEDIAN, stat.quantile("p90", 0.9), stat.IQR, stat.MAD)
    statistics_by_column = {
        "amt_balance": robust_statistics,
        "amt_drawings_current": robust_statistics,
    }
    card_balances = open_catalog(spark, data_dir)["credit_card_balance"].select(
        PREVIOUS_LOAN_KEY, *statistics_by_column
    )
    return Rollup(
        PREVIOUS_LOAN_KEY, "credit_card_balance", custom=statistics_by_column
    ).apply(card_balances)


def approx_installment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate payment quartiles per loan in one pass. Mergeable sketches scale to any group size."""
    payments = open_catalog(spark, data_dir)["installments_payments"].filter(
        F.col(PREVIOUS_LOAN_KEY).isNotNull()
    )
    percentiles_by_column = {
        name: F.percentile_approx(replace_non_finite(F.col(name)), [0.25, 0.75], 1_000)
        for name in PAYMENT_COLUMNS
    }
    quartiles = [
        percentiles[index].alias(f"installments_{name}_{statistic}")
        for name, percentiles in percentiles_by_column.items()
        for index, statistic in enumerate(("p25", "p75"))
    ]
    return payments.groupBy(PREVIOUS_LOAN_KEY).agg(
        F.count("*").alias("n_rows"), *quartiles
    )


def customer_order_rollup(
    spark: SparkSession, data_dir: str, pack: bool = True
) -> DataFrame:
    """Apply the same rollup to a non-credit hierarchy: line items to orders to customers."""
    tables = open_catalog(spark, data_dir).load(["customer", "orders", "lineitem"])
    items = tables["lineitem"].select(
        "l_orderkey", "l_quantity", "l_extendedprice", "l_returnflag"
    )
    orders = tables["orders"].select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority"
    )
    item_branch = TableNode(
        "lineitem", items, Rollup("l_orderkey", "lineitem"), parent_key="o_orderkey"
    )
    order_branch = TableNode(
        "orders",
        orders,
        Rollup("o_custkey", "orders"),
        [item_branch],
        parent_key="c_custkey",
    )
    return flatten(tables["customer"].select("c_custkey"), [order_branch], pack)
