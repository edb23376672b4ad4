"""Stream tables: state keeps its last versions, however long a stream runs; outputs are added once."""

import os
import tempfile

from startide.streaming import state


def test_state_takes_the_same_room_for_ever(spark):
    table, folders = tempfile.mkdtemp(prefix="state-"), set()
    for epoch in [0, 1, 1.5, 1.5, *range(2, 10)]:
        state.write_version(spark.range(int(epoch * 2)), table, epoch)
        if epoch >= 2:
            folders.add(len(os.listdir(table)))
            assert state.read_version(spark, table, epoch, "id long").count() == int((1.5 if epoch == 2 else epoch - 1) * 2)
    assert folders == {3} and state.read_version(spark, table, None, "id long").count() == 18
    assert state.read_version(spark, table + "-none", None, "id long").count() == 0


def test_a_half_written_version_is_passed_over(spark):
    table = tempfile.mkdtemp(prefix="state-")
    for epoch in (0, 1):
        state.write_version(spark.range(epoch + 1), table, epoch)
    os.remove(os.path.join(table, "version=1", "_SUCCESS"))
    assert state.read_version(spark, table, None, "id long").count() == 1


def test_a_replayed_epoch_is_added_once(spark):
    table = tempfile.mkdtemp(prefix="outputs-")
    for epoch, rows in [(0, 5), (1, 3), (1, 9)]:
        state.write_once(spark.range(rows), table, epoch)
    assert state.read_all(spark, table, "id long").count() == 8 and sorted(os.listdir(table)) == ["epoch=0", "epoch=1"]
