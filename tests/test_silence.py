"""Silences of brokers against a plain pass over all arrivals, however these are cut into batches."""

from __future__ import annotations

import datetime as dt
import random

from quayside.streaming import silence


def plain(rows, hours=24):
    now, out = max(t for _, t in rows), set()
    for broker in {b for b, _ in rows} - {None}:
        times = sorted({t for b, t in rows if b == broker})
        for t, following in zip(times, [*times[1:], None]):
            if (following or now) - t > dt.timedelta(hours=hours):
                out.add((broker, t, following))
    return out


def test_any_batches_and_repeated_ones_give_the_same_silences(spark, tmp_path):
    draw = random.Random(9)
    start = dt.datetime(2026, 2, 1)
    rows = [(draw.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=draw.randrange(20_000))) for _ in range(60)]
    rows += [(4, start), (4, start + dt.timedelta(hours=24)), (5, start), (5, start + dt.timedelta(hours=24, microseconds=1)), (None, start + dt.timedelta(days=20))] + rows[:5]
    rows.sort(key=lambda r: r[1])
    for trial, cuts in enumerate([[], [1, 2, 30, 31, 50], sorted(draw.sample(range(len(rows)), 8))]):
        out = f"{tmp_path}/{trial}"
        for batch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            part = spark.createDataFrame(rows[a:b], "broker_id long, received_at timestamp").repartition(2)
            silence.watch_batch(part, batch, out)
            if batch % 3 == 1:  # as after a crash
                silence.watch_batch(part, batch, out)
            assert {tuple(r) for r in silence.read_silences(spark, out).collect()} == plain(rows[:b])
