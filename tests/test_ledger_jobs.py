import os

import pytest

from pickyard.plans import ledger_jobs as J
from tests.compare import assert_same

CASES = [
    (J.latest_line_versions, J.LATEST_LINE_VERSIONS_SQL),
    (J.line_version_changes, J.LINE_VERSION_CHANGES_SQL),
    (J.line_match_keys, J.LINE_MATCH_KEYS_SQL),
    (J.line_scope_select, J.LINE_SCOPE_SELECT_SQL),
    (J.report_page, J.REPORT_PAGE_SQL),
    (J.order_line_report, J.ORDER_LINE_REPORT_SQL),
    (J.line_allocation_status, J.LINE_ALLOCATION_STATUS_SQL),
    (J.unallocated_lines, J.UNALLOCATED_LINES_SQL),
    (J.order_totals, J.ORDER_TOTALS_SQL),
    (J.orders_with_lines, J.ORDERS_WITH_LINES_SQL),
    (J.lot_remaining, J.LOT_REMAINING_SQL),
    (J.unreserved_lots, J.UNRESERVED_LOTS_SQL),
    (J.order_suggestions, J.ORDER_SUGGESTIONS_SQL),
    (J.orphan_suggestions, J.ORPHAN_SUGGESTIONS_SQL),
    (J.overpromised_lots, J.OVERPROMISED_LOTS_SQL),
    (J.inventory_by_skus, J.INVENTORY_BY_SKUS_SQL),
    (J.stock_coverage_by_sku, J.STOCK_COVERAGE_BY_SKU_SQL),
    (J.known_sku_split, J.KNOWN_SKU_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, folder, job, sql):
    data_dir = os.path.join(root, folder)
    assert_same(job(spark, data_dir), sql, data_dir)
