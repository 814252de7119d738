import gc

import numpy as np

from firstbill.models.passes import settle_worker, sum_over_rows


def test_gc_freeze_applies_to_workers_but_not_driver(spark):
    driver_freeze_count = gc.get_freeze_count()
    (n_frozen_tasks,) = sum_over_rows(
        spark.range(2, numPartitions=2),
        lambda _: [np.array([gc.get_freeze_count() > 10_000])],
    )
    settle_worker()
    assert (
        n_frozen_tasks.tolist() == [2] and gc.get_freeze_count() == driver_freeze_count
    )
