"""Visit analytics against brute-force versions over the routed sf0.01 rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from feedforge.plans import clickstream, visits

COLS = ["msg_id", "route", "USER_ID", "HOST_EXTENSION", "PRODUCT_ID", "STEP", "PRICE", "PRODUCT_NUMBER", "ORDER_ID",
        "PROMO_CODE", "SHIPPING_METHOD", "PAYMENT_METHOD", "DATE"] + [f"CATEGORY_{i}" for i in range(1, 7)]


def rfc3339(s):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})", s or "")
    if not m:
        return None
    try:
        t = datetime.fromisoformat(m.group(1))
    except ValueError:
        return None
    t = t.replace(microsecond=int((m.group(2) or "0").ljust(6, "0")[:6]))
    z = m.group(3)
    off = timedelta(0) if z == "Z" else timedelta(hours=int(z[:3]), minutes=int(z[0] + z[4:]))
    return t - off


@pytest.fixture(scope="module")
def events(spark, sf001):
    rows = clickstream.routed_hits(spark, sf001).filter("route != 'rejects'").select(*COLS).collect()
    once = {}
    for r in rows:
        once[r.msg_id] = r.asDict()
    for e in once.values():
        e["t"] = rfc3339(e["DATE"])
    return list(once.values())


def sessions_of(events):
    by = defaultdict(list)
    for e in events:
        if e["USER_ID"] is not None and e["t"] is not None:
            by[e["USER_ID"]].append(e)
    out = {}
    for u, evs in by.items():
        evs.sort(key=lambda e: e["t"])
        n, prev = 0, None
        for e in evs:
            if prev is None or (e["t"] - prev).total_seconds() > 1800:
                n += 1
            out.setdefault((u, n), []).append(e)
            prev = e["t"]
    return out


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def approx(x):
    return None if x is None else round(x, 6)


def test_pixel_sessions(spark, sf001, events):
    want = Counter()
    for (u, i), evs in sessions_of(events).items():
        want[(u, i, len(evs), sum(e["route"] == "product_details" for e in evs), sum(e["route"] == "add_to_cart" for e in evs),
              sum(e["route"] == "basket" and e["STEP"] == "Checkout" for e in evs))] += 1
    got = rows(visits.pixel_sessions(spark, sf001), "user_id", "session_index", "events", "product_views", "add_to_carts", "checkouts")
    assert got == want


def test_session_funnel(spark, sf001, events):
    stage = {"product_list": 1, "product_details": 1, "search": 1, "add_to_cart": 2}
    steps = {"FirstStep": 3, "DeliverySelectionStep": 4, "PaymentSelectionStep": 5, "Checkout": 6}
    reach = [max(stage.get(e["route"]) or steps.get(e["STEP"]) or 0 for e in evs) for evs in sessions_of(events).values()]
    counts = [sum(m >= k for m in reach) for k in range(1, 7)]
    got = {r.stage_order: (r.sessions, approx(r.rate)) for r in visits.session_funnel(spark, sf001).collect()}
    for k in range(1, 7):
        rate = None if k == 1 or counts[k - 2] == 0 else approx(counts[k - 1] / counts[k - 2])
        assert got[k] == (counts[k - 1], rate)


def test_daily_funnel(spark, sf001, events):
    sets = defaultdict(lambda: [set(), set(), set(), set()])
    for e in events:
        if e["USER_ID"] is None or e["t"] is None:
            continue
        s = sets[(e["t"].date(), e["HOST_EXTENSION"])]
        if e["route"] in ("product_list", "product_details", "search"):
            s[0].add(e["USER_ID"])
        if e["route"] == "add_to_cart":
            s[1].add(e["USER_ID"])
        if e["route"] == "basket" and e["STEP"] == "FirstStep":
            s[2].add(e["USER_ID"])
        if e["route"] == "basket" and e["STEP"] == "Checkout":
            s[3].add(e["USER_ID"])
    want = Counter((d, h, *map(len, s)) for (d, h), s in sets.items())
    got = rows(visits.daily_funnel(spark, sf001), "day", "host_extension", "browsers", "carters", "basket_starters", "buyers")
    assert got == want


def test_product_cart_rate_and_top_viewed(spark, sf001, events):
    views, adds = Counter(), Counter()
    for e in events:
        if e["route"] == "product_details":
            views[e["PRODUCT_ID"]] += 1
        elif e["route"] == "add_to_cart":
            adds[e["PRODUCT_ID"]] += 1
    want = Counter((p, views[p], adds[p], approx(adds[p] / views[p]) if views[p] else None) for p in set(views) | set(adds))
    got = Counter((r.product_id, r.views, r.adds, approx(r.rate)) for r in visits.product_cart_rate(spark, sf001).collect())
    assert got == want
    daily = defaultdict(lambda: [0, set()])
    for e in events:
        if e["route"] == "product_details" and e["t"] is not None:
            d = daily[(e["t"].date(), e["PRODUCT_ID"])]
            d[0] += 1
            if e["USER_ID"] is not None:
                d[1].add(e["USER_ID"])
    by_day = defaultdict(list)
    for (day, p), (v, us) in daily.items():
        by_day[day].append((-v, p.encode(), p, v, len(us)))
    want_top = Counter()
    for day, items in by_day.items():
        for rank, it in enumerate(sorted(items)[:20], 1):
            want_top[(day, rank, it[2], it[3], it[4])] += 1
    assert rows(visits.top_viewed_products(spark, sf001), "day", "rank", "product_id", "views", "viewers") == want_top


def test_checkout_revenue_queries(spark, sf001, events):
    co = [e for e in events if e["route"] == "basket" and e["STEP"] == "Checkout"]
    promo = defaultdict(list)
    for e in co:
        promo[e["PROMO_CODE"]].append(e)
    want = Counter(
        (k, len(v), len({e["ORDER_ID"] for e in v if e["ORDER_ID"] is not None}), approx(sum(e["PRICE"] for e in v)), approx(sum(e["PRICE"] for e in v) / len(v)))
        for k, v in promo.items()
    )
    got = Counter((r.promo_code, r.checkouts, r.orders, approx(r.revenue), approx(r.avg_price)) for r in clickstream.promo_code_revenue(spark, sf001).collect())
    assert got == want
    mix = Counter((e["SHIPPING_METHOD"], e["PAYMENT_METHOD"]) for e in co)
    want_mix = Counter((s, p, n, approx(n / len(co))) for (s, p), n in mix.items())
    got_mix = Counter((r.shipping_method, r.payment_method, r.checkouts, approx(r.share)) for r in clickstream.checkout_method_mix(spark, sf001).collect())
    assert got_mix == want_mix


def test_breadcrumb_traffic(spark, sf001, events):
    nodes = defaultdict(lambda: [0, set()])
    for e in events:
        if e["route"] != "product_list":
            continue
        cats = [e[f"CATEGORY_{i}"] for i in range(1, 7)]
        for i in range(1, 7):
            if any(c is None for c in cats[:i]):
                break
            n = nodes[("|".join(cats[:i]), i)]
            n[0] += 1
            if e["USER_ID"] is not None:
                n[1].add(e["USER_ID"])
    want = Counter((p, lvl, v, len(u)) for (p, lvl), (v, u) in nodes.items())
    assert rows(visits.breadcrumb_traffic(spark, sf001), "path", "level", "views", "viewers") == want


def test_co_viewed_pairs_and_abandonment(spark, sf001, events):
    pairs = Counter()
    abandoned = Counter()
    order = {"FirstStep": 1, "DeliverySelectionStep": 2, "PaymentSelectionStep": 3}
    for (u, i), evs in sessions_of(events).items():
        prods = sorted({e["PRODUCT_ID"] for e in evs if e["route"] == "product_details" and e["PRODUCT_ID"] is not None})
        for a, b in combinations(prods, 2):
            pairs[(a, b)] += 1
        basket = [e for e in evs if e["route"] == "basket"]
        if basket and not any(e["STEP"] == "Checkout" for e in basket):
            last = max(basket, key=lambda e: (e["t"], order[e["STEP"]], e["PRICE"]))
            furthest = max(basket, key=lambda e: order[e["STEP"]])["STEP"]
            abandoned[(u, i, furthest, last["PRICE"], last["PRODUCT_NUMBER"])] += 1
    want = Counter((a, b, n) for (a, b), n in pairs.items() if n >= 2)
    got = rows(visits.co_viewed_pairs(spark, sf001, block=3), "product_a", "product_b", "sessions")
    assert got == want
    assert rows(visits.basket_abandonment(spark, sf001), "user_id", "session_index", "last_step", "basket_value", "products") == abandoned


def test_pairs_of_wide_groups(spark):
    """Two long sessions of 12,000 products each share three of them; writing out all their pairs would take gigabytes."""
    wide = [("u", i, f"p{i * 11997 + k}") for i in (0, 1) for k in range(12000)]
    alone = [("v", k, f"p{k}") for k in range(23997)]  # so that each product is in two sessions
    narrow = [("w", 1, p) for p in ("p1", "p2", "p11998", "q")] + [("w", 2, "p2"), ("w", 2, "q")]
    items = spark.createDataFrame(wide + alone + narrow, "u string, s int, p string")
    got = rows(visits.pairs_seen_together(items, ["u", "s"], 2), "product_a", "product_b", "groups")
    want = {("p11997", "p11998"): 2, ("p11997", "p11999"): 2, ("p11998", "p11999"): 2, ("p1", "p2"): 2, ("p1", "p11998"): 2, ("p11998", "p2"): 2, ("p2", "q"): 2}
    assert got == Counter((*p, n) for p, n in want.items())


def test_wide_groups_count_like_others(spark):
    groups = [(g, f"p{(g * k * k + k) % 37}") for g in range(90) for k in range(2 + g % 9)]
    items = spark.createDataFrame(sorted(set(groups)), "g int, p string")
    of = {g: sorted(p for h, p in set(groups) if h == g) for g in range(90)}
    pairs = Counter(pair for products in of.values() for pair in combinations(products, 2))
    for least in (1, 2, 3):
        want = Counter((*p, n) for p, n in pairs.items() if n >= least)
        assert rows(visits.pairs_seen_together(items, ["g"], least, block=2, wide=4), "product_a", "product_b", "groups") == want
