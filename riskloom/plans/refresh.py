"""Incremental refresh of per-applicant bureau summaries from monthly bureau deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.packed import unpack
from riskloom.operators.hierarchy import aggregate_hierarchy
from riskloom.operators.lineage import checkpoint
from riskloom.operators.skew import semi_join_keys
from riskloom.plans.history import bureau_branch
from riskloom.plans.tables import APPLICANT_KEY, BUREAU_KEY, open_catalog
from riskloom.sources.stored import BatchLog, KeyedTable


class BureauSummaries:
    """A persisted table with one bureau summary per applicant, and the underlying monthly records.

    Exact quartiles cannot be updated incrementally, so the records are retained and summaries are
    recomputed for the applicants affected by a delivery. No other rows are computed or written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.records = BatchLog(spark, f"{folder}/bureau_balance")
        self.summaries = KeyedTable(spark, f"{folder}/bureau_summaries", APPLICANT_KEY)

    def merge(self, credits: DataFrame, balances: DataFrame, delivery: str) -> None:
        """Append a delivery's monthly records and upsert the summaries. The first delivery summarises every applicant.

        Idempotent: rerunning a completed delivery is a no-op, and rerunning an interrupted one completes it.
        """
        if self.summaries.has(delivery):
            return
        self.records.append(balances, delivery)
        history = self.records.read()
        if self.summaries.exists():
            affected_credits = credits.join(
                self.records.read(delivery).select(BUREAU_KEY).distinct(),
                BUREAU_KEY,
                "left_semi",
            )
            credits = checkpoint(
                semi_join_keys(credits, affected_credits, APPLICANT_KEY)
            )
            history = checkpoint(semi_join_keys(history, credits, BUREAU_KEY))
        summaries = aggregate_hierarchy(bureau_branch(credits, history), pack=True)
        self.summaries.upsert(
            summaries.select(F.lit(delivery).alias("delivery"), "*"), delivery
        )

    def read(self, pack: bool = False) -> DataFrame:
        """Return one row per applicant with the ``delivery`` that last updated it and its statistics, optionally packed."""
        return self.summaries.read() if pack else unpack(self.summaries.read())


def merge_bureau_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Merge the monthly records in ``data_dir`` into the summaries stored in ``output_dir``.

    ``data_dir`` holds all credits as ``bureau``, and only the new records as ``bureau_balance``.
    """
    catalog = open_catalog(spark, data_dir)
    summaries = BureauSummaries(spark, output_dir)
    summaries.merge(catalog["bureau"], catalog["bureau_balance"], delivery)
    return summaries.read()
