import os

import pytest
from pyspark.sql import functions as F

from pickyard.plans import allocation_jobs as J
from tests.compare import assert_same

CASES = [
    (J.match_diagnostics, J.MATCH_DIAGNOSTICS_SQL),
    (J.tiered_candidates, J.TIERED_CANDIDATES_SQL),
    (J.candidates_by_rule, J.CANDIDATES_BY_RULE_SQL),
    (J.best_candidate_per_line, J.BEST_CANDIDATE_PER_LINE_SQL),
    (J.exact_match_candidates, J.EXACT_MATCH_CANDIDATES_SQL),
    (J.item_or_sku_candidates, J.ITEM_OR_SKU_CANDIDATES_SQL),
    (J.pick_sequence_class, J.PICK_SEQUENCE_CLASS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, folder, job, sql):
    data_dir = os.path.join(root, folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_skus_play_no_part_where_items_match(spark):
    """Lines and lots of many SKUs with a blank item are one entry on each side, not
    one for each pair of SKUs."""
    rows = [(n, f"SKU-{n}", " ", "LOT-B", 5) for n in range(300)]
    both = spark.createDataFrame(rows, "order_item_id long, sku string, item_id string, "
                                       "qualifier string, available_qty long")
    keyed = (both.withColumn("names", F.array(F.lit("t:"))).withColumn("qual", F.lit("=LOT-B")))
    assert [tuple(r) for r in J.matching_stock(keyed, keyed).collect()] == [(["t:"], "=LOT-B", 300, 1500)]
    found = J._seq_candidate_counts(both, both, True)
    assert {(r.n_lots, r.lots_qty) for r in found.collect()} == {(300, 1500)}
