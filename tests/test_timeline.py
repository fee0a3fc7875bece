"""As-of joins and peaks against plain loops, on made-up times that often coincide."""

from __future__ import annotations

import datetime as dt
import random

from tunedata.operators.timeline import join_latest, peak_by_hour

START = dt.datetime(2025, 6, 1)


def _times(draw, count, hours=30):
    """Times in steps of ten minutes, so that many are equal or on the hour."""
    return [START + dt.timedelta(minutes=10 * draw.randint(0, 6 * hours)) for _ in range(count)]


def test_latest_event_before_each_row(spark):
    draw = random.Random(1)
    rows = list(enumerate(_times(draw, 300, 60))) + [(300, None), (301, START - dt.timedelta(days=3))]
    events = [(k, at, f"e{k}" if k % 5 else None) for k, at in enumerate(_times(draw, 25))]
    got = join_latest(
        spark.createDataFrame(rows, "id int, at timestamp"), "at",
        spark.createDataFrame(events, "event int, since timestamp, name string"), "since", "event", ["event", "name"],
    )
    want = []
    for k, at in rows:
        _, event, name = max(((since, e, n or "") for e, since, n in events if at and since <= at), default=(None, None, None))
        want.append((k, at, event, name or None))
    assert got.columns == ["id", "at", "event", "name"]
    assert sorted((r.id, r.at, r.event, r.name) for r in got.collect()) == sorted(want, key=lambda r: r[0])


def test_peaks_of_open_spans(spark):
    draw = random.Random(2)
    spans = [(a, b if k % 9 else None, k % 4) for k, (a, b) in enumerate(zip(_times(draw, 60, 40), _times(draw, 60, 90)))]
    got = peak_by_hour(spark.createDataFrame(spans, "a timestamp, b timestamp, n long"), "a", "b", {"count": "1L", "sum": "n"})
    want = {}
    for hour in (START + dt.timedelta(hours=h) for h in range(100)):
        for at in (hour + dt.timedelta(minutes=m) for m in range(0, 60, 10)):
            held = [n for a, b, n in spans if b and a <= at < b]
            if held:
                most = want.get(hour, (0, 0))
                want[hour] = max(most[0], len(held)), max(most[1], sum(held))
    assert {r.hour: (r[1], r[2]) for r in got.collect()} == want and want
