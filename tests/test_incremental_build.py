"""Models updated export by export equal a full rebuild after any load, also after one that failed halfway."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clickmart.jobs import incremental
from clickmart.jobs.models import ModelGraph
from clickmart.sources.io import read_web_events
from tests.compare import normalize_rows


def test_loads_equal_a_full_rebuild(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_web_events(spark, f"{data_root}/odd/web_events.parquet")
    # Three exports. Purchases are dealt out again, so that the earliest event of an order may come last.
    late = F.when(F.col("event_name") == "purchase", F.pmod(F.xxhash64("event_timestamp", "user_pseudo_id"), F.lit(3)))
    turn = F.coalesce(late, F.when(F.col("event_date") < "20250101", 0).otherwise(F.when(F.col("event_date") < "20250116", 1).otherwise(2)))
    raw = raw.withColumn("shard_date", F.element_at(F.array(*map(F.lit, ["20241231", "20250115", "20250131"])), (turn + 1).cast("int")))
    raw.write.parquet(f"{folder}/web_events.parquet")

    def check(end, models=None):
        full = ModelGraph(spark, folder, end=end)
        for name, stored in (models or incremental.stored_models(spark, folder)).items():
            assert normalize_rows(stored.collect()) == normalize_rows(getattr(full, name).collect()), (name, end)
        return full

    assert incremental.incremental_build(spark, folder, end="2024-12-31").count() == 1
    before = check("2024-12-31")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "product_performance", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_build(spark, folder)
    check("2024-12-31")

    passes = []
    with monkeypatch.context() as counted:
        build = incremental.product_performance
        counted.setattr(incremental, "product_performance", lambda *args: passes.append(1) or build(*args))
        log = sorted(incremental.incremental_build(spark, folder).collect())
    after = check("2025-01-31")
    # Exports that wait together share one pass, and the models can still be read as the first of them left them.
    assert len(passes) == 1
    check("2025-01-15", incremental.stored_models(spark, folder, after="20250115"))
    assert [r.last_shard for r in log] == ["20241231", "20250115", "20250131"]
    assert sum(r.events for r in log) == raw.count()
    assert sum(r.new_sessions for r in log) == after.session_funnel.count()
    assert sum(r.new_transactions for r in log) == after.transactions.count()
    assert log[0].new_sessions == before.session_funnel.count()

    graphs = [ModelGraph(spark, folder, end=end) for end in ("2024-12-31", "2025-01-15", "2025-01-31")]
    orders = [{t.transaction_id: (t.transaction_timestamp, t.purchase_event_key) for t in g.transactions.collect()} for g in graphs]
    sessions = [{(s.user_pseudo_id, s.ga_session_id) for s in g.session_funnel.collect()} for g in graphs]
    for k in (1, 2):
        assert log[k].replaced_transactions == sum(orders[k][t] != event for t, event in orders[k - 1].items())
        new = ModelGraph(spark, raw=raw.where(F.col("shard_date") == log[k].last_shard)).events_flat
        assert log[k].reopened_sessions == len(sessions[k - 1] & {(e.user_pseudo_id, e.ga_session_id) for e in new.collect()})
    assert sorted(incremental.incremental_build(spark, folder).collect()) == log
