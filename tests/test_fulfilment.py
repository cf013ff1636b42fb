"""Order fulfilment, carrier promises and products bought together, against plain
Python over the sf0.01 feeds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from feedforge.operators import shipments as sh
from feedforge.operators.quality import REJECT
from feedforge.plans import clickstream, fulfilment, parcels, visits
from feedforge.plans.bookings import parsed_bookings


def deliveries(spark, sf001):
    first, tracked = {}, set()
    for e in parcels.tracking_events(spark, sf001).filter("consignmentNumber is not null and occurred is not null").collect():
        tracked.add(e.consignmentNumber)
        if e.status == "delivered":
            first[e.consignmentNumber] = min(e.occurred, first.get(e.consignmentNumber, e.occurred))
    return first, tracked


def test_order_fulfilment(spark, sf001):
    first, tracked = deliveries(spark, sf001)
    of_order = defaultdict(set)
    for s in sh.shipment_shipments(parsed_bookings(spark, sf001)).filter(f"{REJECT} is null").collect():
        if s.Type != "shipmentReturn":
            of_order[s.OrderIdRef].add(s.CarrierConsignmentNumber)
    expected = set()
    for o in visits.checkout_to_booking(spark, sf001).collect():
        mine = of_order.get(o.order_id, set())
        times = [first[c] for c in mine if c in first]
        end = max(times) if mine and len(times) == len(mine) else None
        stage = "delivered" if end else "tracked" if mine & tracked else "booked" if o.booked_at or mine else "ordered"
        hours = (end - o.checkout_time) / timedelta(hours=1) if end and o.checkout_time else None
        expected.add((o.order_id, stage, o.checkout_time, o.booked_at, len(mine), len(times), end, hours and round(hours, 6)))
    found = [(*r[:7], r.hours and round(r.hours, 6)) for r in fulfilment.order_fulfilment(spark, sf001).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert len({r[1] for r in found}) > 2


def test_carrier_on_time_rate(spark, sf001):
    first, _ = deliveries(spark, sf001)
    as_of = max(e.occurred for e in parcels.tracking_latest_status(spark, sf001).collect())
    promised = {(r.carrier_name, r.service): r.promised_hours for r in spark.read.parquet(f"{sf001}/carrier_services.parquet").collect()}
    expected = defaultdict(Counter)
    for b in parcels.booked_consignments(spark, sf001).collect():
        hours = promised.get((b.carrier_name, b.service))
        if hours is not None:
            due, end, day = b.booked_at + timedelta(hours=hours), first.get(b.consignment), b.booked_at.date()
            outcome = "on_time" if end and end <= due else "late" if end or due < as_of else "open"
            expected[b.carrier_name, b.service, day - timedelta(day.weekday())][outcome] += 1
    found = {tuple(r[:3]): tuple(r[3:]) for r in fulfilment.carrier_on_time_rate(spark, sf001).collect()}
    assert found == {k: (c["on_time"], c["late"], c["open"], c["on_time"] / n if (n := c["on_time"] + c["late"]) else None) for k, c in expected.items()} and found


def test_basket_product_mix(spark, sf001):
    orders = defaultdict(set)
    for r in clickstream.routed_hits(spark, sf001).filter("route = 'basket' and STEP = 'Checkout' and ORDER_ID is not null").select("ORDER_ID", "PRODUCT_IDS").collect():
        orders[r.ORDER_ID] |= set((r.PRODUCT_IDS or "").split("|")) - {""}
    expected = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    assert max(map(len, orders.values())) > 64
    assert {(r.product_a, r.product_b): r.orders for r in visits.basket_product_mix(spark, sf001).collect()} == expected
