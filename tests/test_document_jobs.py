import json
import os
import re

import pandas as pd
import pytest

from pickyard.operators import payloads as PY
from pickyard.plans import document_jobs as J
from tests.compare import assert_same

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (J.push_outcomes, J.PUSH_OUTCOMES_SQL),
    (J.integration_log_report, J.INTEGRATION_LOG_REPORT_SQL),
    (J.sheet_row_validation, J.SHEET_ROW_VALIDATION_SQL),
], ids=["push_outcomes", "integration_log_report", "sheet_row_validation"])
def test_matches_reference_sql(spark, root, folder, job, sql):
    data_dir = os.path.join(root, folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def upc_model(text):
    out = []
    for m in re.finditer(r"[0-9]{12}", text):
        s, e = m.start(), m.end()
        before = text[s - 1] if s > 0 else ""
        after = text[e] if e < len(text) else ""
        if re.match(r"[0-9A-Za-z_]", before) or re.match(r"[0-9A-Za-z_]", after):
            continue
        d = [int(c) for c in m.group()]
        if (3 * sum(d[0:11:2]) + sum(d[1:10:2]) + d[11]) % 10 == 0 and m.group() not in out:
            out.append(m.group())
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_codes_match_model(spark, root, folder):
    data_dir = os.path.join(root, folder)
    df = pd.read_parquet(os.path.join(data_dir, "label_texts.parquet"))
    got = {r.file_name: list(r.upcs) for r in J.label_upc_extract(spark, data_dir).collect()}
    want = {r.file_name: upc_model(r.text) for r in df.itertuples()}
    assert got == want
    counts = {}
    for f, codes in want.items():
        for c in codes:
            counts[c] = counts.get(c, 0) + 1
    rendered = {r.upc: (r.copies, r.zpl) for r in J.upc_label_render(spark, data_dir).collect()}
    assert {k: v[0] for k, v in rendered.items()} == counts
    for upc, (_, zpl) in rendered.items():
        assert zpl.count(upc) == 2 and zpl.startswith("^XA\n") and zpl.endswith("\n^XZ")


def test_upc_edge_cases(spark):
    # Made-up label text for the test.
    text = ("036000291452 x036000291452 036000291453 0360002914521 036000291452 "
            "é036000291452é")
    got = PY.extract_upcs(spark.createDataFrame([(text,)], "text string")).first()
    assert list(got.upcs) == ["036000291452"] and got.upc_count == 1


def test_push_outcome_cases(spark):
    log = spark.createDataFrame([
        (1, 1, "PUT", 200, "3 allocations"), (2, 1, "PUT", 204, None),
        (3, 1, "PUT", 405, None), (3, 2, "POST", 200, "done"),
        (4, 1, "PUT", 405, None), (4, 2, "POST", 500, None),
        (5, 1, "PUT", 500, None), (5, 2, "POST", 200, "done"),
        (6, 1, "PUT", 200, "No change"), (6, 1, "PUT", 200, "No change")],
        "order_id bigint, attempt int, method string, status int, summary string")
    got = {r.order_id: (r.outcome, r.via_fallback, r.failed_status, r.attempts)
           for r in PY.push_outcomes(log).collect()}
    assert got == {1: ("ok", False, None, 1), 2: ("noop", False, None, 1),
                   3: ("ok", True, None, 2), 4: ("failed", False, 405, 2),
                   5: ("failed", False, 500, 2), 6: ("noop", False, None, 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_outbox_messages_match_ledger(spark, root, folder):
    data_dir = os.path.join(root, folder)
    ol = pd.read_parquet(os.path.join(data_dir, "order_lines.parquet"))
    cur = ol.sort_values(["order_item_id", "updated_at"], ascending=[True, False]).drop_duplicates(
        "order_item_id")
    sugg = pd.read_parquet(os.path.join(data_dir, "suggestions.parquet"))
    j = sugg.merge(cur[["order_item_id", "order_id"]], on="order_item_id")
    want = {}
    for oid in cur.order_id.unique():
        want[int(oid)] = []
    for r in j[j.qty > 0].itertuples():
        want[int(r.order_id)].append({"orderItemId": int(r.order_item_id),
                                      "receiveItemId": int(r.receive_item_id), "qty": int(r.qty)})
    got = {r.order_id: (json.loads(r.body), r.has_allocations, r.entry_count)
           for r in J.allocation_push_outbox(spark, data_dir).collect()}
    assert set(got) == set(want)
    for oid, entries in want.items():
        entries.sort(key=lambda e: (e["orderItemId"], e["receiveItemId"], e["qty"]))
        assert got[oid] == ({"allocations": entries}, bool(entries), len(entries))
