"""Test the overhead of a pass over cached blocks."""

import gc

import numpy as np

from riskloom.learners.blocks import Blocks, repartition_by_id_hash


def test_workers_exclude_imported_modules_from_garbage_collection(spark):
    def pack_ids(batches):
        return {"ids": np.hstack([batch["id"].to_numpy() for batch in batches])}

    def sum_ids_and_check_gc_tracking(_, ids):
        return [ids.sum(), sum(obj is vars(np) for obj in gc.get_objects())]

    blocks = Blocks.pack(
        repartition_by_id_hash(spark.range(100), 2, seed=0), 2, pack_ids, ["ids"]
    ).hold()
    actual = blocks.total(sum_ids_and_check_gc_tracking, ["ids"])
    blocks.held.unpersist()
    assert actual == [4_950, 0]
