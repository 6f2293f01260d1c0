"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tickpulse.plans import queries
from tests.compare import compare, duckdb_result
from tickpulse.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    result = getattr(queries, name)(spark, data_dir)
    assert compare(result, duckdb_result(data_dir, SQL[name])) is None


def test_every_job_without_sql_is_known():
    jobs = {n for n in dir(queries) if not n.startswith("_")
            and callable(getattr(queries, n))
            and getattr(getattr(queries, n), "__module__", "") == queries.__name__}
    assert jobs - set(SQL) == {"trade_wire_encode", "approx_top_symbols",
                               "dashboard_request_replay"}


def test_encode_round_trip_on_tables(spark, data_root):
    from tickpulse.operators.trades import decode_trades
    data_dir = f"{data_root}/odd"
    encoded = queries.trade_wire_encode(spark, data_dir)
    decoded = queries.trade_wire_decode(spark, data_dir)
    again = decode_trades(encoded.selectExpr("partition", "offset", "value"))
    assert sorted(again.collect()) == sorted(decoded.collect())


def test_approx_top_symbols_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    approx = queries.approx_top_symbols(spark, data_dir).collect()
    exact = {r.symbol: r.tweet_count for r in queries.symbol_totals(spark, data_dir).collect()}
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[min(9, len(counts) - 1)]
    listed = {r.symbol: r.approx_count for r in approx}
    assert len(listed) == min(10, len(exact))
    for s, c in listed.items():
        assert abs(c - exact[s]) <= 0.01 * exact[s]
        assert exact[s] >= 0.99 * c10
    for s, c in exact.items():
        if c > 1.01 * c10:
            assert s in listed
