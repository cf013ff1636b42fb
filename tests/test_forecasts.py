"""The delivery forecast on parcel histories made up for the tests."""

import random
from datetime import datetime, timedelta

from feedforge.plans import forecasts

START = datetime(2026, 3, 1)
SCHEMA = "consignmentNumber string, trackingCode string, status string, occurred timestamp"


def histories(parcels=1500, seed=3):
    """Parcels that take longer from some statuses than from others; some go back or get stuck."""
    r = random.Random(seed)
    rows = []
    for i in range(parcels):
        t = START + timedelta(hours=r.uniform(0, 24 * 30))
        for status, hours in (("booked", 20), ("in transit", 40), ("at depot", 12), ("out for delivery", 5)):
            rows.append((f"c{i}", "x", status, t))
            if r.random() < 0.02:
                break
            t += timedelta(hours=hours * r.uniform(0.7, 1.3))
        else:
            rows.append((f"c{i}", "x", "returned to sender" if r.random() < 0.1 else "delivered", t))
    return rows + [("odd", None, None, START + timedelta(days=20)), ("c1", "x", "delivered", datetime(2026, 6, 1))]


def test_forecast_beats_the_best_single_number_and_sees_no_later_event(spark):
    rows, as_of = histories(), START + timedelta(days=22)
    found = forecasts.delivery_forecast(spark.createDataFrame(rows, SCHEMA), as_of).collect()
    past = {}
    for c, code, status, t in rows:
        if t <= as_of:
            past.setdefault(c, []).append((t, status))
    open_ = {c: max(es, key=lambda e: e[0]) for c, es in past.items() if not {s for _, s in es} & {"delivered", "returned to sender"}}
    assert {(r.consignment, r.occurred, r.status) for r in found} == {(c, *e) for c, e in open_.items()}
    known = [r for r in found if r.actual_hours is not None]
    middle = sorted(r.actual_hours for r in known)[len(known) // 2]
    error = sum(abs(r.actual_hours - r.predicted_hours) for r in known)
    assert len(known) > 100 and error < 0.5 * sum(abs(r.actual_hours - middle) for r in known)
    before = forecasts.delivery_forecast(spark.createDataFrame([r for r in rows if r[3] <= as_of], SCHEMA), as_of).collect()
    assert {(r.consignment, r.predicted_hours) for r in before} == {(r.consignment, r.predicted_hours) for r in found}
    assert all(r.predicted_hours >= 0 for r in found) and all(r.actual_hours is None for r in before)


def test_median_counts_unfinished_cases(spark):
    """Of four cases, one is open after 2 hours: half of the others are delivered at 3."""
    cases = [("a", 1.0, True), ("a", 2.0, False), ("a", 3.0, True), ("a", 9.0, True), ("b", 5.0, False), ("c", 4.5, True), ("c", 7.0, False), ("c", 8.0, False)]
    found = forecasts.median_hours(spark.createDataFrame(cases, "k string, hours double, delivered boolean"), ["k"])
    assert {r.k: r.median for r in found.collect()} == {"a": 3.0, "c": 4.5}


def test_forecast_without_past_deliveries(spark):
    rows = [("c", "x", "booked", START)]
    found = forecasts.delivery_forecast(spark.createDataFrame(rows, SCHEMA), START + timedelta(days=1)).collect()
    assert [(r.predicted_hours, r.actual_hours) for r in found] == [(0.0, None)]
    assert forecasts.delivery_forecast(spark.createDataFrame([], SCHEMA), START).count() == 0
