"""Builders of small topic records for tests."""

import datetime as dt

from tickpulse.schemas import TOPIC_RECORD

EPOCH = dt.datetime(1970, 1, 1)


def ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text)
    return int((t - EPOCH).total_seconds() * 1000)


def records(spark, values, topic="t", partition=0, times=None):
    """Topic records with the given values at consecutive offsets."""
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        data = None if v is None else (v.encode() if isinstance(v, str) else bytes(v))
        ts = times[i] if times else base + dt.timedelta(seconds=i)
        rows.append((bytearray(data) if data is not None else None, topic,
                     partition, i, ts, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)
