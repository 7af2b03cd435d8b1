"""Reports whose filters are data: planners save them, and one run answers all."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.operators import lines as L
from pickyard.plans.page_jobs import merged_headers
from pickyard.sources.tables import read_table


@dataclass(frozen=True)
class SavedReport:
    """Filters of one report over order lines; an absent one lets everything pass."""
    report_id: int
    status: int | None = None
    customer_id: int | None = None
    sku: str | None = None
    created_from: str | None = None
    created_to: str | None = None

    def matches(self) -> Column:
        """Whether a line with its order's header belongs to the report. SKUs are compared
        without case and surrounding spaces; ``created_to`` is exclusive."""
        tests = [F.lit(True)]
        for name in ("status", "customer_id"):
            if getattr(self, name) is not None:
                tests.append(F.col(name) == getattr(self, name))
        if (self.sku or "").strip(" "):
            tests.append(F.lower(F.trim("sku")) == self.sku.strip(" ").lower())
        if self.created_from:
            tests.append(F.col("created_date") >= F.lit(self.created_from).cast("timestamp_ntz"))
        if self.created_to:
            tests.append(F.col("created_date") < F.lit(self.created_to).cast("timestamp_ntz"))
        return F.forall(F.array(*tests), lambda test: F.coalesce(test, F.lit(False)))


#: Every line; all open orders; one product; one customer's orders of twelve days.
SAVED_REPORTS = (
    SavedReport(1),
    SavedReport(2, status=0, sku=""),
    SavedReport(3, sku=" pk-01000-blk "),
    SavedReport(4, customer_id=1, created_from="2025-03-10 00:00:00", created_to="2025-03-21 00:00:00"),
)


def saved_report_run(spark: SparkSession, data_dir: str,
                     reports: tuple[SavedReport, ...] = SAVED_REPORTS) -> DataFrame:
    """Current order lines with their order's header, once for each report they belong
    to. All reports are answered in one pass over the lines."""
    headers = merged_headers(read_table(spark, data_dir, "order_pages")).select(
        "order_id", "customer_id", "status", "created_date", "reference_num")
    lines = L.current_lines(read_table(spark, data_dir, "order_lines")).select(
        "order_item_id", "order_id", "sku", "ordered_qty").join(headers, "order_id")
    hits = F.array_compact(F.array(*(F.when(r.matches(), F.lit(r.report_id).cast("bigint"))
                                     for r in reports)))
    return lines.withColumn("report_id", F.explode(hits)).select(
        "report_id", "order_item_id", "order_id", "customer_id", "status", "created_date",
        "reference_num", "sku", "ordered_qty")
