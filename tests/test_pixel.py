import json

import pytest
from pyspark.sql import functions as F

from conftest import messages
from feedforge.operators import pixel as px

# Access-log entries below are made up for the tests.


def log(query, ua="Agent/1.0", ts="2024-01-01T10:00:00.123456789Z", referer="https://www.shop.fr/ppdp/42", raw_url=None):
    url = raw_url if raw_url is not None else "https://px.example.com/pixel.png?" + query
    req = {"requestUrl": url, "referer": referer}
    if ua is not None:
        req["userAgent"] = ua
    body = {"httpRequest": req}
    if ts is not None:
        body["receiveTimestamp"] = ts
    return json.dumps(body)


def route_one(spark, payload):
    return px.route_pixel(messages(spark, [payload])).first()


def test_sample_product_details(spark):
    q = "product_id=42&env_template=PDP&user_id=U1&host=www.shop.fr&order_product_id="
    r = route_one(spark, log(q))
    assert r.route == "product_details"
    row = px.pixel_table(px.route_pixel(messages(spark, [log(q)])), "product_details").first()
    assert tuple(row) == ("u1", "Agent/1.0", "Fr", "Web", "2024-01-01T10:00:00.123456789Z", "42", None)


@pytest.mark.parametrize(
    "payload",
    [
        "not json", "", "null", "[]", "{\"httpRequest\": {\"requestUrl\": \"https://x/p?a=1\"",
        log("env_template=pdp&host=www.a.fr&product_id=1", ua=None),
        log("env_template=pdp&host=www.a.fr&product_id=1", ts=None),
        log("", raw_url="https://x/pixel.png"),
        log("", raw_url="?env_template=pdp&host=www.a.fr&product_id=1"),
    ],
)
def test_unusable_entries_are_rejected(spark, payload):
    r = route_one(spark, payload)
    assert r.route == "rejects" and r.reject_reason


def params_of(spark, query):
    p = px.pixel_params(messages(spark, [log(query)])).first()
    return p.reject_reason, (dict(p._params) if p._params is not None else None)


def test_last_duplicate_wins(spark):
    _, p = params_of(spark, "product_id=1&product_id=2")
    assert p["product_id"] == "2"
    _, p = params_of(spark, "user_id=1&user_id=")
    assert p["user_id"] is None


def test_value_is_second_piece(spark):
    _, p = params_of(spark, "search_keywords=a=b&x==2&y=&z&w==")
    assert p["search_keywords"] == "a" and p["x"] == "" and p["y"] is None and p["z"] is None and p["w"] is None


def test_decoding_after_lower_case(spark):
    _, p = params_of(spark, "search_keywords=Red+%C3%89t%C3%A9&PROMO=ABC")
    assert p["search_keywords"] == "red Été"
    assert p["promo"] == "abc"


def test_bare_equals_and_bad_escape_reject(spark):
    assert params_of(spark, "a=1&=&b=2")[0] is not None
    assert params_of(spark, "a=1&x=100%")[0] is not None
    assert params_of(spark, "a=1&=b")[0] is None


def test_envelope_overwrites_parameters(spark):
    _, p = params_of(spark, "user_agent=fake&receive_timestamp=x")
    assert p["user_agent"] == "Agent/1.0" and p["receive_timestamp"] == "2024-01-01T10:00:00.123456789Z"


def hosts_of(spark, host):
    h = px.pixel_hosts(messages(spark, [log(f"host={host}&env_template=pdp")])).first()
    return h.platform, h.host_extension


def test_hosts(spark):
    assert hosts_of(spark, "www.shop.co.uk") == ("Web", "Uk")
    assert hosts_of(spark, "m.shop.fr") == ("Mobile", "Fr")
    assert hosts_of(spark, "shop.fr") == ("Other", "Fr")
    assert hosts_of(spark, "www") == (None, None)


@pytest.mark.parametrize(
    "query",
    ["host=m.shop.fr&env_template=pdp&product_id=1", "env_template=pdp&product_id=1", "host=www.a.fr&env_template=hp", "host=www&env_template=pdp&product_id=1"],
)
def test_classify_rejects(spark, query):
    assert route_one(spark, log(query)).route == "rejects"


def test_second_decode_of_template(spark):
    r = route_one(spark, log("host=www.a.fr&env_template=add%2520to%2520cart&add_product_id=9"))
    assert r.route == "add_to_cart"


def basket(spark, query):
    routed = px.route_pixel(messages(spark, [log("host=www.a.fr&" + query)]))
    r = routed.first()
    return r.route, (px.pixel_table(routed, "basket").first() if r.route == "basket" else None)


def test_basket_steps(spark):
    route, row = basket(spark, "env_template=Basket%2C+Step+1&order_products_number=2&order_amount_tf_without_sf=12.5&order_id=9")
    assert route == "basket" and row.PRODUCT_IDS == "" and row.ORDER_ID is None and row.PRICE == 12.5 and row.PRODUCT_NUMBER == 2
    assert basket(spark, "env_template=Basket%2C+Delivery+Selection&order_products_number=2&order_amount_tf_without_sf=1")[0] == "rejects"
    assert basket(spark, "env_template=Basket%2C+Step+1&order_products_number=2.0&order_amount_tf_without_sf=1")[0] == "rejects"
    assert basket(spark, "env_template=Basket%2C+Step+1&order_products_number=2&order_amount_tf_without_sf=12,5")[0] == "rejects"
    assert basket(spark, "env_template=Basket%2C+Step+1&order_products_number=2")[0] == "rejects"
    route, row = basket(
        spark,
        "env_template=Basket%2C+Checkout&order_products_number=1&order_amount_tf_without_sf=9&order_product_id=1|2||"
        "&order_shipping_method=Relay&order_payment_methods=card|gift&order_id=O9&order_promo_code=X",
    )
    assert (row.STEP, row.PRODUCT_IDS, row.SHIPPING_METHOD, row.PAYMENT_METHOD, row.ORDER_ID, row.PROMO_CODE) == (
        "Checkout", "1|2", "relay", "card|gift", "o9", "x",
    )
    route, row = basket(
        spark,
        "env_template=Basket%2C+Delivery+Selection&order_products_number=1&order_amount_tf_without_sf=9&order_product_id=1&order_shipping_method=relay",
    )
    assert row.STEP == "DeliverySelectionStep" and row.SHIPPING_METHOD is None


def test_product_list_levels(spark):
    q = "host=www.a.fr&env_template=plp&page_breadcrumb_id=1%7C2||4|5|6|7"
    routed = px.route_pixel(messages(spark, [log(q)]))
    row = px.pixel_table(routed, "product_list").first()
    assert [row[f"CATEGORY_{i}"] for i in range(1, 7)] == ["1", "2", "", "4", "5", "6"] and row.IS_LANDING is False
    assert route_one(spark, log("host=www.a.fr&env_template=plp&page_breadcrumb_id=%7C")).route == "rejects"
    assert route_one(spark, log("host=www.a.fr&env_template=plp")).route == "rejects"


def test_multi_ids_and_search(spark):
    routed = px.route_pixel(messages(spark, [log("host=www.a.fr&env_template=pdp&product_id=5&product_multi_ids=1%7C2%7C")]))
    assert px.pixel_table(routed, "product_details").first().MULTI_PRODUCT_IDS == "1|2"
    routed = px.route_pixel(messages(spark, [log("host=www.a.fr&env_template=search&search_keywords=a=b")]))
    row = px.pixel_table(routed, "search").first()
    assert row.KEYWORDS == "a" and row.IS_SERP is False
    assert route_one(spark, log("host=www.a.fr&env_template=pdp")).route == "rejects"
    assert route_one(spark, log("host=www.a.fr&env_template=add+to+cart")).route == "rejects"


def test_extended_and_landing(spark):
    df = messages(spark, [log("host=www.a.fr&env_template=serp&search_keywords=x"), log("host=www.a.fr&env_template=hp"), log("host=www.a.fr&env_template=pdp&product_id=1")])
    ext = {r.page_type: r for r in px.pixel_extended_events(df).collect()}
    assert ext["SearchResultPage"].is_serp is True and ext["SearchResultPage"].keywords == "x"
    assert ext["HomePage"].is_serp is None and "ProductDetailPage" not in ext
    land = messages(spark, [log("x=1", referer="https://www.a.fr/pplp/1"), log("x=1", referer="https://www.a.fr/"), log("x=1", referer="https://www.a.fr/ppdp"), log("x=1", referer="https://www.a.fr/other?q")])
    got = sorted(r.landing_type for r in px.pixel_landing_pages(land).collect())
    assert got == ["ProductDetailPage", "ProductListPage", "Unknown"]


def test_every_message_lands_once(spark, sf001):
    from feedforge.plans.clickstream import pixel_feed

    feed = pixel_feed(spark, sf001)
    routed = px.route_pixel(feed)
    total = feed.count()
    assert routed.count() == total
    parts = sum(px.pixel_table(routed, t).count() for t in px.PIXEL_TABLES) + px.pixel_rejects(routed).count()
    assert parts == total
    assert routed.filter((F.col("route") == "rejects") != F.col("reject_reason").isNotNull()).count() == 0


def test_plan_is_narrow_and_parses_once(spark, sf001):
    from feedforge.plans.clickstream import pixel_feed

    routed = px.pixel_table(px.route_pixel(pixel_feed(spark, sf001)), "basket")
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # only the spread of a small input may shuffle; the parse itself adds no exchange
    assert plan.count("Exchange") <= 1
