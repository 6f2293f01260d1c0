"""Physical plan shape of the main jobs."""

import pytest

from tickpulse.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_all_grain_rollups_scan_once(spark, data_root, capsys):
    text = plan_text(queries.ohlcv_all_grains(spark, f"{data_root}/sf0.001"), capsys)
    assert text.count(") Scan parquet") == 1
    assert "HashAggregate" in text or "SortAggregate" in text
    text = plan_text(queries.mention_sentiment_all_grains(spark, f"{data_root}/sf0.001"),
                     capsys)
    assert text.count(") Scan parquet") == 1
    assert "SortAggregate" not in text


def test_time_range_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(queries.trending_symbols(spark, f"{data_root}/sf0.001"), capsys)
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text
