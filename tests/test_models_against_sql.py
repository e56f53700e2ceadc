"""The models below the reports, the funnel table and the usage report agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from clickmart.jobs import core
from clickmart.plans import commerce, events, funnel, usage
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (core.events_flat, events.EVENTS_FLAT_SQL),
    (core.event_items, events.EVENT_ITEMS_SQL),
    (core.transactions, commerce.TRANSACTIONS_SQL),
    (core.transaction_items, commerce.TRANSACTION_ITEMS_SQL),
    (core.session_funnel, funnel.SESSION_FUNNEL_SQL),
    (core.funnel_performance, funnel.FUNNEL_PERFORMANCE_SQL),
    (core.query_usage, usage.QUERY_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_usage_rows_newest_first(spark, data_root):
    dates = [r.usage_date for r in core.query_usage(spark, f"{data_root}/sf0.001").collect()]
    assert dates == sorted(dates, reverse=True)
