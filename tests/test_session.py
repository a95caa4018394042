"""The shared checkpoint folder is set once and holds for a long session."""

from __future__ import annotations

from hydroframe.session import cut_lineage, ensure_checkpoint_dir


def test_checkpoint_folder_stays_the_same(spark):
    first = ensure_checkpoint_dir(spark)
    assert {ensure_checkpoint_dir(spark) for _ in range(300)} == {first}


def test_lineage_cut_after_many_calls(spark):
    for _ in range(300):
        ensure_checkpoint_dir(spark)
    assert cut_lineage(spark.range(5)).count() == 5
