"""The streaming incremental load equals the one-shot load however the input is split."""

from __future__ import annotations

import tempfile

from shipshape.plans import loading
from shipshape.sources.store import TableStore
from shipshape.sources.tables import SRC_ORDERS_SCHEMA, read_table, table_path
from shipshape.streaming.incremental import stream_incremental_load


def test_stream_in_batches_with_restart_equals_batch_load(spark, sf001):
    want = sorted(map(repr, loading.load_incremental(spark, sf001).collect()))
    scratch = tempfile.mkdtemp(prefix="stream-")
    files = f"{scratch}/src"
    read_table(spark, sf001, "src_orders").repartition(4).write.parquet(files)
    store = TableStore(spark, f"{scratch}/store")
    store.register({"tgt_orders": table_path(sf001, "tgt_orders"), "load_state": table_path(sf001, "load_state")})
    mapping = loading.orders_mapping(spark, sf001)
    first = stream_incremental_load(store, loading.ORDERS, mapping, SRC_ORDERS_SCHEMA, files, max_files_per_trigger=1)
    assert sorted(map(repr, first.collect())) == want
    again = stream_incremental_load(store, loading.ORDERS, mapping, SRC_ORDERS_SCHEMA, files, max_files_per_trigger=1)
    assert sorted(map(repr, again.collect())) == want
    batches = store.read_rejects("src_orders").select("run_id").distinct().count()
    assert 1 <= batches <= 4
    assert store.read_rejects("src_orders").count() == loading.advance_watermark(spark, sf001).where(
        "source_table = 'src_orders'").first()["last_failed_rows"]
