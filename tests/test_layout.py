"""File sizes of bounded writes, and white space around labels."""

import os
import tempfile

import pyarrow.parquet as pq

from sensorlake.operators import layout, refine


def test_every_file_but_the_last_is_full(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="layout-"), "t")
    out = layout.sized_write(spark.range(10_030, numPartitions=7), target, 100)
    assert out.count() == out.distinct().count() == 10_030
    sizes = [pq.read_metadata(os.path.join(target, f)).num_rows for f in os.listdir(target) if f.endswith(".parquet")]
    sizes = [n for n in sizes if n]
    assert len(sizes) == 101 and max(sizes) == 100


def test_labels_may_have_any_white_space_around_them(spark):
    rows = [(1, "\tDamaged\n"), (2, "\u00a0healthy "), (3, "dam aged")]
    got = refine.label_pairs(spark.createDataFrame(rows, "id long, status string")).collect()
    assert sorted(map(tuple, got)) == [(1, "damaged"), (2, "healthy")]
