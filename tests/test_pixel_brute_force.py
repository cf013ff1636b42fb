"""The pixel router against a plain-Python reading of the same rules, over
every message of the sf0.01 feed."""

import json
import re

from feedforge.operators import pixel as px
from feedforge.plans.clickstream import pixel_feed

ROUTES = {
    "plp": ("ProductListPage", None), "pdp": ("ProductDetailPage", None),
    "basket, step 1": ("BasketPage", "FirstStep"), "basket, delivery selection": ("BasketPage", "DeliverySelectionStep"),
    "basket, payment selection": ("BasketPage", "PaymentSelectionStep"), "basket, checkout": ("BasketPage", "Checkout"),
    "add to cart": ("AddToCart", None), "search": ("SearchResultPage", None),
}
TABLE = {"AddToCart": "add_to_cart", "BasketPage": "basket", "ProductDetailPage": "product_details", "ProductListPage": "product_list", "SearchResultPage": "search"}


class Bad(Exception):
    pass


def jsplit(s, d):
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(s):
    """Form decoding as UTF-8 with strict escapes."""
    out, buf, i = [], bytearray(), 0
    while i < len(s):
        c = s[i]
        if c == "%":
            h = s[i + 1:i + 3]
            if len(h) < 2 or not re.fullmatch(r"[0-9a-fA-F]{2}", h):
                raise Bad("escape")
            buf.append(int(h, 16))
            i += 3
            continue
        if buf:
            out.append(buf.decode("utf-8", "replace"))
            buf = bytearray()
        out.append(" " if c == "+" else c)
        i += 1
    if buf:
        out.append(buf.decode("utf-8", "replace"))
    return "".join(out)


def route(value):
    try:
        if not re.match(r"\s*\{", value):
            raise Bad("json")
        obj = json.loads(value)
        req = obj.get("httpRequest") or {}
        url, ua, ts = req.get("requestUrl"), req.get("userAgent"), obj.get("receiveTimestamp")
        if not all(isinstance(x, str) for x in (url, ua, ts)):
            raise Bad("fields")
        url = url.lower()
        if url.find("?") < 1:
            raise Bad("query")
        params = {}
        for tok in jsplit(url[url.index("?") + 1:], "&"):
            pieces = jsplit(tok, "=")
            if not pieces:
                raise Bad("eq")
            params[pieces[0]] = decode(pieces[1]) if len(pieces) > 1 else None
        params["user_agent"], params["receive_timestamp"] = ua, ts
        host = params.get("host")
        if host is None:
            raise Bad("host")
        labels = jsplit(host, ".")
        if len(labels) < 2 or labels[0] != "www":
            raise Bad("host")
        if params.get("env_template") is None:
            raise Bad("template")
        page, step = ROUTES.get(decode(params["env_template"].lower()), (None, None))
        if page is None:
            raise Bad("template")
        ext = labels[-1][:1].upper() + labels[-1][1:]
        common = (params.get("user_id"), ua, ext, "Web", ts)
        get = params.get
        if page == "ProductListPage":
            if get("page_breadcrumb_id") is None:
                raise Bad("plp")
            cats = jsplit(get("page_breadcrumb_id"), "|")
            cats = (cats + [None] * 6)[:6]
            row = common + (False, *cats)
            if row[6] is None:
                raise Bad("required")
        elif page == "BasketPage":
            n = get("order_products_number")
            if n is None or not re.fullmatch(r"[+-]?[0-9]+", n) or not -2**31 <= int(n) < 2**31:
                raise Bad("count")
            ids = get("order_product_id")
            if step != "FirstStep" and ids is None:
                raise Bad("ids")
            price = get("order_amount_tf_without_sf")
            if price is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price):
                raise Bad("required")
            late = step in ("PaymentSelectionStep", "Checkout")
            row = common + (
                step, get("order_shipping_method") if late else None,
                get("order_payment_methods") if step == "Checkout" else None,
                get("order_id") if step == "Checkout" else None,
                get("order_promo_code"), float(price), int(n), "|".join(jsplit(ids, "|")) if ids is not None else "",
            )
        elif page == "ProductDetailPage":
            if get("product_id") is None:
                raise Bad("required")
            multi = get("product_multi_ids")
            row = common + (get("product_id"), "|".join(jsplit(multi, "|")) if multi is not None else None)
        elif page == "AddToCart":
            if get("add_product_id") is None:
                raise Bad("required")
            row = common + (get("add_product_id"),)
        else:
            row = common + (False, get("search_keywords"))
        return TABLE[page], row
    except (Bad, ValueError, AttributeError, TypeError):
        return "rejects", None


def test_router_matches_brute_force(spark, sf001):
    feed = pixel_feed(spark, sf001)
    routed = px.route_pixel(feed)
    got = {}
    for name in px.PIXEL_TABLES:
        for r in px.pixel_table(routed, name, ["msg_id"]).collect():
            got[r.msg_id] = (name, tuple(r)[1:])
    for r in routed.filter("route = 'rejects'").select("msg_id").collect():
        got[r.msg_id] = ("rejects", None)
    want = {r.msg_id: route(r.value) for r in feed.collect()}
    mismatches = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not mismatches[:5], f"{len(mismatches)} mismatches"
