"""Put-away onto partial pallets and slot clustering against sequential models."""

import pytest

from pickyard.plans.stock_jobs import pallet_top_up, slot_clustering


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_top_up_takes_first_pallet_with_room(spark, root, folder):
    d, room = f"{root}/{folder}", {}
    for r in spark.read.parquet(f"{d}/pallets.parquet").orderBy("pallet_id").collect():
        if r.remaining_space:
            room.setdefault(str(r.item_id), []).append([r.pallet_id, r.remaining_space])
    want = {}
    for r in spark.read.parquet(f"{d}/putaways.parquet").orderBy("putaway_id").collect():
        hit = next((p for p in room.get(str(r.item_id), []) if p[1] > r.qty), None)
        if hit:
            hit[1] -= r.qty
        want[r.putaway_id] = tuple(hit) if hit else (None, None)
    got = {r.incoming_id: (r.pallet_no, r.space_left) for r in pallet_top_up(spark, d).collect()}
    assert got == want and any(p for p, _ in want.values())


def test_clustering_takes_next_slot(spark, root):
    rows = slot_clustering(spark, f"{root}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{root}/sf0.01/batch_items.parquet").count()
    slots = {}
    for r in rows:
        slots.setdefault(r.batch_id, set()).add(r.slot)
    assert all(r.clustered_slot in slots[r.batch_id] for r in rows if r.clustered_slot)
    assert any(r.clustered_slot != r.slot for r in rows)
