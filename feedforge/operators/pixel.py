"""Tracking-pixel clickstream: access-log JSON to five typed tables.

The parser is one chain of built-in expressions:

1. ``pixel_requests``: take the lower-cased request URL, user agent and
   receive time from the log JSON; the URL must have a query.
2. ``pixel_params``: split the query into form-decoded parameters, the
   last duplicate winning, and add the envelope's user agent and time.
3. ``pixel_hosts``: platform and country extension from ``host``.
4. ``pixel_classify``: keep accepted subdomains and known templates,
   giving page type and basket step.
5. ``pixel_events``: per-page attributes and mandatory-parameter checks.

``route_pixel`` then assigns each message to exactly one table (or the
rejects), checking each table's REQUIRED columns. Every stage keeps the
input columns and adds a nullable ``reject_reason``; nothing raises on
bad data. Costly parses sit behind a ``Generate`` barrier so filter
push-down cannot inline (and repeat) them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import parse_object
from ..functions.text import (
    capitalize_first,
    form_decode,
    int32_or_null,
    plain_number_or_null,
    split_keep_leading,
)
from ..functions import memo
from .quality import REJECT, Field, TableSpec, first_reason, table

LOG_SCHEMA = "httpRequest: struct<requestUrl: string, userAgent: string, referer: string>, receiveTimestamp: string"

# Template name (lower-cased, decoded twice) -> (page type, basket step).
DEFAULT_ROUTES: dict[str, tuple[str, str | None]] = {
    "plp": ("ProductListPage", None),
    "pdp": ("ProductDetailPage", None),
    "basket, step 1": ("BasketPage", "FirstStep"),
    "basket, delivery selection": ("BasketPage", "DeliverySelectionStep"),
    "basket, payment selection": ("BasketPage", "PaymentSelectionStep"),
    "basket, checkout": ("BasketPage", "Checkout"),
    "add to cart": ("AddToCart", None),
    "search": ("SearchResultPage", None),
}

# Extra templates of the extended route table: home, login and
# search-engine result pages (the latter flagged as SERP).
EXTENDED_ROUTES: dict[str, tuple[str, str | None]] = {
    "hp": ("HomePage", None),
    "login": ("LoginPage", None),
    "serp": ("SearchResultPage", "serp"),
}

DEFAULT_SUBDOMAINS = ("www",)

# Page type -> destination table of the default routes.
PAGE_TABLES = {
    "AddToCart": "add_to_cart",
    "BasketPage": "basket",
    "ProductDetailPage": "product_details",
    "ProductListPage": "product_list",
    "SearchResultPage": "search",
}

BASKET_STEPS = ("FirstStep", "DeliverySelectionStep", "PaymentSelectionStep", "Checkout")

_COMMON = (
    Field("USER_ID"),
    Field("USER_AGENT", required=True),
    Field("HOST_EXTENSION"),
    Field("PLATFORM", required=True),
    Field("DATE", required=True),
)

ADD_TO_CART = table("add_to_cart", *_COMMON, Field("PRODUCT_ID", required=True))
BASKET = table(
    "basket",
    *_COMMON,
    Field("STEP", required=True),
    Field("SHIPPING_METHOD"),
    Field("PAYMENT_METHOD"),
    Field("ORDER_ID"),
    Field("PROMO_CODE"),
    Field("PRICE", "double", required=True),
    Field("PRODUCT_NUMBER", "bigint", required=True),
    Field("PRODUCT_IDS"),
)
PRODUCT_DETAILS = table(
    "product_details",
    Field("USER_ID"),
    Field("USER_AGENT", required=True),
    Field("HOST_EXTENSION", required=True),
    Field("PLATFORM", required=True),
    Field("DATE", required=True),
    Field("PRODUCT_ID", required=True),
    Field("MULTI_PRODUCT_IDS"),
)
PRODUCT_LIST = table(
    "product_list",
    *_COMMON,
    Field("IS_LANDING", "boolean", required=True),
    Field("CATEGORY_1", required=True),
    *(Field(f"CATEGORY_{i}") for i in range(2, 7)),
)
SEARCH = table("search", *_COMMON, Field("IS_SERP", "boolean", required=True), Field("KEYWORDS"))

PIXEL_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (ADD_TO_CART, BASKET, PRODUCT_DETAILS, PRODUCT_LIST, SEARCH)
}

EVENT_COLUMNS = [
    "page_type", "basket_step", "user_id", "user_agent", "host_extension", "platform", "date",
    "product_id", "product_ids", "categories", "price", "product_number", "promo_code",
    "shipping_method", "payment_method", "order_id", "keywords", "is_landing", "is_serp",
]


def _barrier(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Evaluate ``expr`` once per row: a one-element ``explode`` is a plan
    node that filters are not pushed through, so the expression is not
    inlined into later predicates."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def pin(df: DataFrame, names: list[str]) -> DataFrame:
    """Compute the named columns once, behind a barrier: later filters on
    them stop at the ``Generate`` node instead of inlining (and
    multiplying) the expressions that define them."""
    others = [c for c in df.columns if c not in names]
    packed = df.select(*others, F.explode(F.array(F.struct(*names))).alias("_pin"))
    return packed.select(*others, *[F.col("_pin")[n].alias(n) for n in names])


def _add_reason(df: DataFrame, reason: Column) -> DataFrame:
    if REJECT in df.columns:
        return df.withColumn(REJECT, F.coalesce(F.col(REJECT), reason))
    return df.withColumn(REJECT, reason)


def _requests_exprs(value: str) -> dict[str, Column]:
    log = F.col("_log")
    url = F.col("_url")
    reason = first_reason(
        (F.col("_not_object"), "payload is not a JSON object"),
        (url.isNull(), "log entry has no httpRequest.requestUrl string"),
        (F.col("_user_agent").isNull(), "log entry has no httpRequest.userAgent string"),
        (F.col("_receive_ts").isNull(), "log entry has no receiveTimestamp string"),
        (F.instr(url, "?") <= 1, "request URL has no query after its first character"),
    )
    return {
        "parse": parse_object(F.col(value), LOG_SCHEMA),
        "fields": [
            F.lower(log["httpRequest"]["requestUrl"]).alias("_url"),
            log["httpRequest"]["userAgent"].alias("_user_agent"),
            log["receiveTimestamp"].alias("_receive_ts"),
            log["httpRequest"]["referer"].alias("_referer"),
            log.isNull().alias("_not_object"),
        ],
        "reason": reason,
    }


def pixel_requests(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse the log JSON; add ``_url`` (lower-cased), ``_user_agent``,
    ``_receive_ts``, ``_referer`` and a reason for unusable entries."""
    e = memo(("pixel_requests", value), lambda: _requests_exprs(value))
    parsed = _barrier(df, e["parse"], "_log")
    out = parsed.select(*df.columns, *e["fields"])
    return _add_reason(out, e["reason"]).drop("_not_object")


def _param_entries(query: Column) -> Column:
    """Query string -> array of (key, raw, value) in token order."""
    tokens = split_keep_leading(query, "&")
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"),
            F.when(t.rlike("(?s)=.*[^=]"), F.split_part(t, F.lit("="), F.lit(2))).alias("raw"),
            t.rlike("\\A=+\\z").alias("only_eq"),
        ),
    )


def _params_exprs() -> dict[str, Column]:
    ok = F.col(REJECT).isNull()
    query = F.when(ok, F.substring(F.col("_url"), F.instr(F.col("_url"), "?") + 1, 1 << 30))
    decoded = F.transform(
        _param_entries(query),
        lambda e: F.struct(e["key"].alias("key"), e["raw"].alias("raw"), form_decode(e["raw"]).alias("value"), e["only_eq"].alias("only_eq")),
    )
    entries = F.col("_entries")
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )
    envelope = F.array(
        F.struct(F.lit("user_agent").alias("key"), F.col("_user_agent").alias("value")),
        F.struct(F.lit("receive_timestamp").alias("key"), F.col("_receive_ts").alias("value")),
    )
    kept = F.transform(
        F.filter(last, lambda e: ~e["key"].isin("user_agent", "receive_timestamp")),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")),
    )
    reason = first_reason(
        (F.exists(entries, lambda e: e["only_eq"]), "query has a token made only of '='"),
        (F.exists(entries, lambda e: e["raw"].isNotNull() & e["value"].isNull()), "query has a value with a bad percent escape"),
    )
    return {
        "decoded": decoded,
        "reason": F.when(ok, reason),
        "params": F.when(F.col(REJECT).isNull(), F.map_from_entries(F.concat(kept, envelope))),
    }


def pixel_params(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_params``: the decoded parameter map of each usable message.

    A repeated key keeps its last token, even a null one; ``user_agent``
    and ``receive_timestamp`` are then set from the envelope. A token of
    only '=' signs or a bad escape in any value rejects the message."""
    e = memo(("pixel_params",), _params_exprs)
    req = pixel_requests(df, value)
    # the decoded tokens become a plain column before the lambdas read
    # them, so splitting and decoding run once per message
    staged = pin(req.withColumn("_entries", e["decoded"]), ["_entries"])
    out = _add_reason(staged, e["reason"]).withColumn("_params", e["params"])
    return pin(out.drop("_entries"), [REJECT, "_params"])


def param(name: str) -> Column:
    """Value of one decoded parameter, null when absent."""
    return F.col("_params").getItem(name)


def _hosts_exprs() -> dict[str, Column]:
    labels = F.col("_labels")
    n = F.size(labels)
    first = F.get(labels, 0)
    two = labels.isNotNull() & (n >= 2)
    return {
        "host": param("host"),
        "labels": split_keep_leading(param("host"), "."),
        "host_extension": F.when(two, capitalize_first(F.element_at(labels, -1))),
        "platform": F.when(two, F.when(first == "www", "Web").when(first == "m", "Mobile").otherwise("Other")),
    }


def pixel_hosts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_host``, ``_labels``, ``platform`` and ``host_extension``.

    With two or more host labels, the extension is the last label
    capitalised and the platform is Web for ``www``, Mobile for ``m``,
    Other otherwise; fewer labels leave both null."""
    e = memo(("pixel_hosts",), _hosts_exprs)
    p = pixel_params(df, value)
    p = p.select("*", e["host"].alias("_host"), e["labels"].alias("_labels"))
    return p.select("*", e["host_extension"].alias("host_extension"), e["platform"].alias("platform"))


def _route_case(template: Column, routes: Mapping[str, tuple[str, str | None]], part: int) -> Column:
    expr = None
    for name, target in routes.items():
        v = target[part]
        v_col = F.lit(None).cast("string") if v is None else F.lit(v)
        expr = F.when(template == name, v_col) if expr is None else expr.when(template == name, v_col)
    return expr if expr is not None else F.lit(None).cast("string")


def _classify_exprs(subdomains: tuple[str, ...], routes: tuple[tuple[str, tuple[str, str | None]], ...]) -> dict[str, Column]:
    table = dict(routes)
    known = F.col("_template").isin(list(table))
    labels = F.col("_labels")
    gate = labels.isNotNull() & (F.size(labels) >= 2) & F.get(labels, 0).isin(list(subdomains))
    reason = first_reason(
        (F.col("_host").isNull(), "no host parameter"),
        (~gate, "host is not an accepted subdomain with at least two labels"),
        (param("env_template").isNull(), "no env_template parameter"),
        (F.col("_template").isNull(), "env_template has a bad percent escape"),
        (~known, "unknown env_template"),
    )
    ok = F.col(REJECT).isNull()
    return {
        "template": form_decode(F.lower(param("env_template"))),
        "reason": F.when(F.col(REJECT).isNull(), reason),
        "page_type": F.when(ok, F.when(known, _route_case(F.col("_template"), table, 0))),
        "basket_step": F.when(ok, F.when(known, _route_case(F.col("_template"), table, 1))),
    }


def pixel_classify(
    df: DataFrame,
    subdomains: Iterable[str] = DEFAULT_SUBDOMAINS,
    routes: Mapping[str, tuple[str, str | None]] = DEFAULT_ROUTES,
    value: str = "value",
) -> DataFrame:
    """Add ``page_type``, ``basket_step`` and ``_template``; reject hosts
    outside ``subdomains`` (or with one label) and unknown templates."""
    subs, table = tuple(subdomains), tuple(routes.items())
    e = memo(("pixel_classify", subs, table), lambda: _classify_exprs(subs, table))
    h = pixel_hosts(df, value).withColumn("_template", e["template"])
    h = _add_reason(h, e["reason"])
    h = h.select("*", e["page_type"].alias("page_type"), e["basket_step"].alias("basket_step"))
    return h


def _events_exprs() -> dict:
    pt = F.col("page_type")
    step = F.col("basket_step")
    basket = pt == "BasketPage"
    count = int32_or_null(param("order_products_number"))
    checks = first_reason(
        ((pt == "ProductListPage") & param("page_breadcrumb_id").isNull(), "product list without page_breadcrumb_id"),
        (basket & count.isNull(), "basket step without a 32-bit integer order_products_number"),
        (basket & (step != "FirstStep") & param("order_product_id").isNull(), "basket step without order_product_id"),
    )
    ok = F.col(REJECT).isNull()
    ids = param("order_product_id")
    serp = step == "serp"
    cols = {
        "page_type": pt,
        "basket_step": F.when(~serp | step.isNull(), step),
        "user_id": F.nullif(param("user_id"), F.lit("")),
        "user_agent": F.col("_user_agent"),
        "host_extension": F.col("host_extension"),
        "platform": F.col("platform"),
        "date": F.col("_receive_ts"),
        "product_id": F.when(pt == "ProductDetailPage", param("product_id")).when(pt == "AddToCart", param("add_product_id")),
        "product_ids": F.when(
            basket, F.when(ids.isNull(), F.array().cast("array<string>")).otherwise(split_keep_leading(ids, "|"))
        ).when(pt == "ProductDetailPage", split_keep_leading(param("product_multi_ids"), "|")),
        "categories": F.when(pt == "ProductListPage", split_keep_leading(param("page_breadcrumb_id"), "|")),
        "price": F.when(basket, param("order_amount_tf_without_sf")),
        "product_number": F.when(basket, count),
        "promo_code": F.when(basket, param("order_promo_code")),
        "shipping_method": F.when(basket & step.isin("PaymentSelectionStep", "Checkout"), param("order_shipping_method")),
        "payment_method": F.when(basket & (step == "Checkout"), param("order_payment_methods")),
        "order_id": F.when(basket & (step == "Checkout"), param("order_id")),
        "keywords": F.when(pt == "SearchResultPage", param("search_keywords")),
        "is_landing": F.when(pt == "ProductListPage", F.lit(False)),
        "is_serp": F.when(pt == "SearchResultPage", F.coalesce(serp, F.lit(False))),
    }
    return {"checks": F.when(F.col(REJECT).isNull(), checks), "cols": [F.when(ok, c).alias(n) for n, c in cols.items()], "names": list(cols)}


def pixel_events(
    df: DataFrame,
    subdomains: Iterable[str] = DEFAULT_SUBDOMAINS,
    routes: Mapping[str, tuple[str, str | None]] = DEFAULT_ROUTES,
    value: str = "value",
) -> DataFrame:
    """One wide typed event per message; rejected messages keep nulls and
    a reason. Extended route tables may mark a step ``serp`` for
    search-engine result pages, which sets ``is_serp`` and clears the step."""
    e = memo(("pixel_events",), _events_exprs)
    c = _add_reason(pixel_classify(df, subdomains, routes, value), e["checks"])
    keep = [*df.columns, "_referer", "_params", "_template"]
    out = c.select(*keep, REJECT, *e["cols"])
    return pin(out, [REJECT, *e["names"]])


def _table_columns() -> dict[str, Column]:
    """Every column of the five tables, derived from the event row."""
    cats = {f"CATEGORY_{i}": F.get(F.col("categories"), i - 1) for i in range(1, 7)}
    return {
        "USER_ID": F.col("user_id"),
        "USER_AGENT": F.col("user_agent"),
        "HOST_EXTENSION": F.col("host_extension"),
        "PLATFORM": F.col("platform"),
        "DATE": F.col("date"),
        "PRODUCT_ID": F.col("product_id"),
        "STEP": F.col("basket_step"),
        "SHIPPING_METHOD": F.col("shipping_method"),
        "PAYMENT_METHOD": F.col("payment_method"),
        "ORDER_ID": F.col("order_id"),
        "PROMO_CODE": F.col("promo_code"),
        "PRICE": plain_number_or_null(F.col("price")),
        "PRODUCT_NUMBER": F.col("product_number"),
        "PRODUCT_IDS": F.array_join(F.col("product_ids"), "|"),
        "MULTI_PRODUCT_IDS": F.array_join(F.col("product_ids"), "|"),
        "IS_LANDING": F.col("is_landing"),
        **cats,
        "IS_SERP": F.col("is_serp"),
        "KEYWORDS": F.col("keywords"),
    }


TABLE_COLUMNS = list(dict.fromkeys(c for t in PIXEL_TABLES.values() for c in t.columns))


def _route_exprs() -> dict:
    tcols = _table_columns()
    route = F.when(F.col(REJECT).isNull(), F.coalesce(*[F.when(F.col("page_type") == k, F.lit(v)) for k, v in PAGE_TABLES.items()]))
    refusal = None
    for name, spec in PIXEL_TABLES.items():
        cond = F.col("_table") == name
        refusal = F.when(cond, spec.refusal()) if refusal is None else refusal.when(cond, spec.refusal())
    return {
        "table": route.alias("_table"),
        "cols": [tcols[c].alias(c) for c in TABLE_COLUMNS],
        "refusal": refusal,
        "route": F.when(F.col(REJECT).isNull(), F.col("_table")).otherwise(F.lit("rejects")),
    }


def route_pixel(
    df: DataFrame,
    subdomains: Iterable[str] = DEFAULT_SUBDOMAINS,
    value: str = "value",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Give every message its single destination: ``route`` is one of the
    five table names or ``rejects``, and ``reject_reason`` is set exactly
    for rejects. All table columns are added, typed; each table reads
    its own subset. ``keep`` names columns of the parsed message to keep, such as ``_params``."""
    e = memo(("route_pixel",), _route_exprs)
    ev = pixel_events(df, subdomains, DEFAULT_ROUTES, value)
    # Upper-case table columns replace the event columns: names are
    # compared case-insensitively, so the two sets cannot coexist.
    staged = ev.select(*df.columns, *keep, REJECT, "page_type", e["table"], *e["cols"])
    staged = _add_reason(staged, e["refusal"])
    out = staged.withColumn("route", e["route"])
    return pin(out.drop("_table"), ["route", REJECT, *TABLE_COLUMNS])


def pixel_table(routed: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of one clickstream table from ``route_pixel`` output."""
    spec = PIXEL_TABLES[name]
    keep = keep or []
    return routed.filter(F.col("route") == name).select(
        *keep, *[F.col(f.name).cast(f.type).alias(f.name) for f in spec.fields]
    )


def pixel_rejects(routed: DataFrame) -> DataFrame:
    """Rejects table: the raw payload and the reason."""
    return routed.filter(F.col("route") == "rejects").select("msg_id", "publish_time", "value", REJECT)


def pixel_extended_events(df: DataFrame, value: str = "value", extra_routes: Mapping[str, tuple[str, str | None]] | None = None) -> DataFrame:
    """Rows the extended route table adds: home, login and search-engine
    result pages (plus any caller-named templates), with common columns."""
    routes = dict(extra_routes or EXTENDED_ROUTES)
    ev = pixel_classify(df, DEFAULT_SUBDOMAINS, routes, value)
    kept = ev.filter(F.col(REJECT).isNull())
    serp = F.col("basket_step") == "serp"
    return kept.select(
        *[c for c in df.columns if c != value],
        F.col("page_type"),
        F.nullif(param("user_id"), F.lit("")).alias("user_id"),
        F.col("_user_agent").alias("user_agent"),
        F.col("host_extension"),
        F.col("platform"),
        F.col("_receive_ts").alias("date"),
        F.when(serp, param("search_keywords")).alias("keywords"),
        F.when(serp, F.lit(True)).alias("is_serp"),
    )


def pixel_landing_pages(df: DataFrame, value: str = "value") -> DataFrame:
    """Landing classification by the referer's first path segment:
    ``pplp`` is a product list, ``ppdp`` a product detail, else Unknown."""
    p = pixel_params(df, value).filter(F.col(REJECT).isNull())
    ref = form_decode(F.lower(F.col("_referer")))
    # the text after the first http:// or https://, up to the next one
    text = F.regexp_extract(ref, "(?s)https?://(.*?)(?=https?://|\\z)", 1)
    segments = split_keep_leading(text, "/")
    has = ref.rlike("https?://") & (text != "") & (F.size(segments) >= 2)
    seg = F.get(segments, 1)
    landing = F.when(seg == "pplp", "ProductListPage").when(seg == "ppdp", "ProductDetailPage").otherwise("Unknown")
    return p.filter(ref.isNotNull() & has).select(
        *[c for c in df.columns if c != value],
        landing.alias("landing_type"),
        F.lit(True).alias("is_landing"),
    )
