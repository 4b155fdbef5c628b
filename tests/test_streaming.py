import datetime as dt
import decimal
import os
import tempfile

from comptide.sources.schemas import SCHEMAS
from comptide.streaming.keyed_table import merge_epoch, read_table
from comptide.streaming.txn_upsert import KEY, ORDER, start_txn_upsert, upserted_txns


def _row(txn_id, order_no, line, loaded_at, comp_date=dt.date(2023, 1, 5)):
    values = {f: None for f in SCHEMAS["txns"].fieldNames()}
    values.update(txn_id=txn_id, order_no=order_no, line=line, subline=1, event_type="SC-DK-001-001",
                  policy_no="PL-1", comp_date=comp_date, loaded_at=loaded_at, unit_id=4101,
                  value=decimal.Decimal("1.0000000000"))
    return tuple(values[f] for f in SCHEMAS["txns"].fieldNames())


T = dt.datetime


def test_stream_upsert_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, target, ckpt = (os.path.join(work, n) for n in ("landing", "target", "checkpoint"))
    schema = SCHEMAS["txns"]
    first = [
        _row(1, "A", 1, T(2023, 3, 1)),
        _row(2, "A", 1, T(2023, 2, 1)),           # older re-delivery of key A/1 arriving later
        _row(3, "B", 1, T(2023, 3, 1)),
    ]
    second = [
        _row(4, "B", 1, T(2023, 3, 1)),           # same loaded_at as txn 3: higher txn_id wins
        _row(5, "C", 2, T(2024, 6, 1), dt.date(2022, 1, 1)),   # late row, long after comp_date
        _row(0, "A", 1, T(2022, 1, 1)),           # stale version of A/1
    ]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    start_txn_upsert(spark, landing, target, ckpt, compact_every=2).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    start_txn_upsert(spark, landing, target, ckpt, compact_every=2).awaitTermination()
    # A restart with nothing new changes nothing.
    start_txn_upsert(spark, landing, target, ckpt, compact_every=2).awaitTermination()
    got = sorted((r.order_no, r.line, r.txn_id) for r in upserted_txns(spark, target).collect())
    assert got == [("A", 1, 1), ("B", 1, 4), ("C", 2, 5)]


def test_replaying_an_epoch_gives_the_same_table(spark):
    root = tempfile.mkdtemp(prefix="keyed-test-")
    schema = SCHEMAS["txns"]
    b0 = spark.createDataFrame([_row(1, "A", 1, T(2023, 1, 1)), _row(2, "B", 1, T(2023, 1, 1))], schema)
    b1 = spark.createDataFrame([_row(3, "A", 1, T(2023, 2, 1))], schema)
    merge_epoch(b0, root, 0, KEY, ORDER, 4)
    merge_epoch(b1, root, 1, KEY, ORDER, 4)
    once = sorted(r.txn_id for r in read_table(spark, root, schema, KEY, ORDER).collect())
    merge_epoch(b1, root, 1, KEY, ORDER, 4)   # the same micro-batch delivered again after a failure
    twice = sorted(r.txn_id for r in read_table(spark, root, schema, KEY, ORDER).collect())
    assert once == twice == [2, 3]


def test_compaction_keeps_the_latest_row_per_key_across_bases_and_epochs(spark):
    root = tempfile.mkdtemp(prefix="keyed-test-")
    schema = SCHEMAS["txns"]
    batches = [
        [_row(1, "A", 1, T(2023, 1, 1)), _row(2, "B", 1, T(2023, 1, 1))],
        [_row(3, "A", 1, T(2023, 2, 1))],                                   # compacted into base=1
        [_row(4, "B", 1, T(2022, 1, 1)), _row(5, "C", 1, T(2023, 1, 1))],   # stale B arrives late
        [_row(6, "A", 1, T(2023, 2, 1))],                                   # base=3; ties on loaded_at
        [_row(7, "C", 1, T(2024, 1, 1))],                                   # after the newest base
    ]
    for epoch, rows in enumerate(batches):
        merge_epoch(spark.createDataFrame(rows, schema), root, epoch, KEY, ORDER, 2)
    from comptide.streaming.keyed_table import committed
    assert committed(spark, root, "base") == [1, 3]
    got = sorted((r.order_no, r.txn_id) for r in read_table(spark, root, schema, KEY, ORDER).collect())
    assert got == [("A", 6), ("B", 2), ("C", 7)]
    merge_epoch(spark.createDataFrame(batches[3], schema), root, 3, KEY, ORDER, 2)   # replay a compacting epoch
    again = sorted((r.order_no, r.txn_id) for r in read_table(spark, root, schema, KEY, ORDER).collect())
    assert again == got


def test_parts_grow_with_the_number_of_epochs(spark):
    """Each row is written once for its epoch and once for each size of part."""
    from comptide.streaming.keyed_table import committed_paths
    root = tempfile.mkdtemp(prefix="keyed-test-")
    schema = SCHEMAS["txns"]
    for epoch in range(9):
        merge_epoch(spark.createDataFrame([_row(epoch, f"O{epoch}", 1, T(2023, 1, 1))], schema), root, epoch, KEY, ORDER, 2)
    sizes = {e: spark.read.parquet(p).count() for e, p in committed_paths(spark, root, "base").items()}
    assert sizes == {1: 2, 3: 4, 5: 2, 7: 8}
    assert read_table(spark, root, schema, KEY, ORDER).count() == 9


def test_a_batch_is_folded_once(spark):
    """Each epoch is one folder: its rows as they came, or folded with the epochs before it."""
    from comptide.streaming.keyed_table import committed
    root = tempfile.mkdtemp(prefix="keyed-test-")
    schema = SCHEMAS["txns"]
    batches = [[_row(1, "A", 1, T(2023, 1, 1)), _row(2, "A", 1, T(2023, 1, 1)), _row(2, "A", 1, T(2023, 1, 1))],
               [_row(3, "B", 1, None), _row(4, "B", 1, T(2023, 1, 1)), _row(5, None, 1, None), _row(6, None, 1, None)],
               [_row(7, "A", 1, T(2022, 1, 1))]]
    found = []
    for epoch, rows in enumerate(batches):
        merge_epoch(spark.createDataFrame(rows, schema), root, epoch, KEY, ORDER, 2)
        found.append(sorted(r.txn_id for r in read_table(spark, root, schema, KEY, ORDER).collect()))
    assert found == [[2], [2, 4, 6], [2, 4, 6]]
    assert (committed(spark, root, "epoch"), committed(spark, root, "base")) == ([0, 2], [1])


def test_another_compaction_interval_after_a_restart_loses_nothing(spark):
    schema = SCHEMAS["txns"]
    for intervals in ((2, 3), (3, 2), (4, 3)):
        root = tempfile.mkdtemp(prefix="keyed-test-")
        for epoch in range(9):
            rows = spark.createDataFrame([_row(epoch, f"O{epoch}", 1, T(2023, 1, 1))], schema)
            merge_epoch(rows, root, epoch, KEY, ORDER, intervals[epoch > 3])
            assert read_table(spark, root, schema, KEY, ORDER).count() == epoch + 1
