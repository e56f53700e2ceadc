"""The day-close report equals plain counts over the sessions of both logs."""

from __future__ import annotations

from collections import defaultdict

from clickmart.jobs import build
from clickmart.jobs.models import ModelGraph
from clickmart.sources.io import read_web_events
from tests.compare import normalize_rows


def test_day_close_restatement(spark, data_root):
    folder = f"{data_root}/odd"
    daily, live, final = (read_web_events(spark, f"{folder}/web_events{s}.parquet") for s in ("", "_intraday", "_final"))
    closed = {r.shard_date for t in (daily, final) for r in t.select("shard_date").distinct().collect()}
    still_live = live.where(~live.shard_date.isin(list(closed)))
    assert still_live.count() > 0
    rows = defaultdict(lambda: [0] * 8)
    for k, raw in enumerate((daily.union(live), daily.union(final).union(still_live))):
        for s in ModelGraph(spark, raw=raw).session_funnel.collect():
            for c, value in enumerate((1, int(s.has_valid_purchase), s.transactions, s.purchase_revenue)):
                rows[s.session_date][2 * c + k] += value
    want = normalize_rows([(day, *values) for day, values in rows.items()], 4)
    for _ in range(2):
        assert normalize_rows(build.day_close_restatement(spark, folder).collect(), 4) == want
