"""Schemas and keys of the lender's tables, and helpers for the train and test application splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_as_null, quote
from riskloom.operators.lineage import parquet_writer
from riskloom.sources.catalog import Catalog, TableSpec

APPLICANT_KEY = "sk_id_curr"
BUREAU_KEY = "sk_id_bureau"
PREVIOUS_LOAN_KEY = "sk_id_prev"
TARGET = "target"
SPLIT_COLUMN = "side"
NON_FEATURE_COLUMNS = (SPLIT_COLUMN, APPLICANT_KEY, TARGET)

# Sentinel value of days_employed for unemployed applicants.
SENTINELS = {"days_employed": 365243}
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

TRAIN = "application_train"
TEST = "application_test"
EXPORT_LINES = "application_csv_lines"
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
CREDIT_TABLES = (TRAIN, TEST, *HISTORY_TABLES)

APPLICATION_SCHEMA = """
    sk_id_curr bigint, name_contract_type string, flag_own_car string, flag_own_realty string,
    income_type string, education_type string, family_status string, occupation_type string,
    organization_type string, cnt_children bigint, cnt_fam_members double, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, region_population_relative double,
    region_rating bigint, days_birth bigint, days_employed bigint, days_registration bigint,
    days_id_publish bigint, days_last_phone_change bigint, ext_source_1 double, ext_source_2 double,
    ext_source_3 double, own_car_age double, living_area_avg double, common_area_avg double,
    cnt_bureau_enquiries double, flag_mobile bigint"""


def _build_table_spec(keys: list[str], schema: str) -> TableSpec:
    return TableSpec(keys, dict(field.split() for field in schema.split(",")))


TABLE_SPECS = {
    TRAIN: _build_table_spec(
        [APPLICANT_KEY, TARGET], f"{APPLICATION_SCHEMA}, target int"
    ),
    TEST: _build_table_spec([APPLICANT_KEY], APPLICATION_SCHEMA),
    "bureau": _build_table_spec(
        [BUREAU_KEY, APPLICANT_KEY],
        """sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string, contract_ref string,
        days_credit bigint, credit_day_overdue bigint, days_credit_enddate double, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_max_overdue double""",
    ),
    "bureau_balance": _build_table_spec(
        [BUREAU_KEY], "sk_id_bureau bigint, months_balance bigint, status string"
    ),
    "previous_application": _build_table_spec(
        [PREVIOUS_LOAN_KEY, APPLICANT_KEY],
        """sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        code_reject_reason string, name_goods_category string, purpose_note string, amt_application double,
        amt_credit double, amt_annuity double, rate_down_payment double, cnt_payment double, days_decision bigint""",
    ),
    "pos_cash_balance": _build_table_spec(
        [PREVIOUS_LOAN_KEY],
        """sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment_future double,
        sk_dpd bigint, name_contract_status string""",
    ),
    "installments_payments": _build_table_spec(
        [PREVIOUS_LOAN_KEY],
        """sk_id_prev bigint, sk_id_curr bigint, num_instalment_number bigint, days_instalment double,
        days_entry_payment double, amt_instalment double, amt_payment double""",
    ),
    "credit_card_balance": _build_table_spec(
        [PREVIOUS_LOAN_KEY],
        """sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit_actual bigint, amt_drawings_current double, name_contract_status string""",
    ),
    EXPORT_LINES: _build_table_spec(
        ["line_id", "file_name", "line_no", "exported_at", "line_text"],
        "line_id bigint, file_name string, line_no int, line_text string",
    ),
    "customer": _build_table_spec(["c_custkey"], "c_custkey bigint"),
    "orders": _build_table_spec(
        ["o_orderkey", "o_custkey"], "o_orderkey bigint, o_custkey bigint"
    ),
    "lineitem": _build_table_spec(["l_orderkey"], "l_orderkey bigint"),
}


def open_catalog(
    spark: SparkSession, data_dir: str, infer_types: bool = False
) -> Catalog:
    """Return a catalog of the tables in ``data_dir``, stored as Parquet or as CSV with a header row."""
    return Catalog(spark, data_dir, TABLE_SPECS, infer_types)


def with_split_label(df: DataFrame, split: str) -> DataFrame:
    """Prepend the split label as the ``side`` column and replace NaN with null."""
    return nan_as_null(df).select(F.lit(split).alias(SPLIT_COLUMN), "*")


def load_applications(catalog: Catalog) -> DataFrame:
    """Return the union of the training and test applications. Test rows have a null target."""
    tables = catalog.load([TRAIN, TEST])
    test = with_split_label(tables[TEST], "test").withColumn(
        TARGET, F.lit(None).cast("int")
    )
    return with_split_label(tables[TRAIN], "train").unionByName(test)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split. Spark prunes the other split from the plan, so it is not read."""
    return df.filter(F.col(SPLIT_COLUMN) == split)


def store_sides(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``<path>/side=train`` and ``<path>/side=test`` partitions in one pass and read them back."""
    parquet_writer(df).option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=SPLIT_COLUMN
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quote, df.columns))
    )
