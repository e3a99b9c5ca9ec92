"""A tiny hand-computed store: three items, one promotion and five orders.

All keys, names, brands and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from martlet.sources.raw import ITEM_LOGS_SCHEMA, PROMOTIONS_SCHEMA, PURCHASE_LOGS_SCHEMA, RawFeeds

CATEGORY = {"A": "Chocolate", "B": "Crisps", "C": "Dips"}


def payload(item: str, price, brand: str | None = "Acme", **extra) -> str:
    body = {"time_item_created_in_source_utc": "2022-12-01T00:00:00.000Z"}
    if brand is not None:
        body["brand_name"] = brand
    body.update({
        "item_category": CATEGORY[item],
        "name": [{"lang": "de", "value": f"{item} de"}, {"lang": "en", "value": f"{item} en"}],
        "price_attributes": [{"product_base_price": price, "vat_rate_in_percent": 19}],
        "weight_in_grams": 100,
    })
    body.update(extra)
    return json.dumps(body)


LOGS = [
    ("L1", "A", "2023-01-01 08:00:00.000 Z", payload("A", 2.00)),
    ("L2", "A", "2023-02-01 08:00:00.000 Z", payload("A", 2.50)),
    ("L2", "A", "2023-02-01 08:00:00.000 Z", payload("A", None)),
    ("L3", "A", "2023-03-01 08:00:00.000 Z", payload("A", -2.50)),
    ("L4", "B", "2023-01-01 08:00:00.000 Z", payload("B", 1.00, brand=None)),
    ("L5", "C", "2023-01-01 08:00:00.000 Z", payload("C", 0)),
]

PROMOS = [(dt.date(2023, 2, 10), dt.date(2023, 2, 12), "A", "percent off", 20)]


def basket(*entries) -> str:
    return json.dumps([{"item_count": n, "item_key": k} for k, n in entries])


ORDERS = [
    ("O1", "2023-01-15 10:00:00 Z", "c1", 1000, 0.50, 3.00, 5.00, basket(("A", 2), ("B", 1))),
    ("O2", "2023-02-10 00:00:00 Z", "c1", 1000, 0.50, 3.00, 5.00, basket(("A", 1), ("B", 3))),
    ("O3", "2023-02-12 00:00:00 Z", "c2", 1000, 0.50, 3.00, 5.00, basket(("A", 2))),
    ("O4", "2023-03-05 10:00:00 Z", "c2", 1000, 0.50, 3.00, 3.50, basket(("A", 1), ("C", 1))),
    ("O5", "2023-03-06 10:00:00 Z", "c3", 1000, 0.50, 3.00, 0.00, "[]"),
]


def feeds(spark, logs=LOGS, promos=PROMOS, orders=ORDERS) -> RawFeeds:
    return RawFeeds(spark.createDataFrame(logs, ITEM_LOGS_SCHEMA),
                    spark.createDataFrame(promos, PROMOTIONS_SCHEMA),
                    spark.createDataFrame(orders, PURCHASE_LOGS_SCHEMA))


def write_feeds(spark, folder: str, first: RawFeeds, second: RawFeeds | None = None) -> str:
    """Write feeds as the raw files a job reads (second delivery optional)."""
    for suffix, f in (("", first), ("_next", second if second is not None else None)):
        if f is None:
            f = RawFeeds(*(df.limit(0) for df in (first.item_logs, first.promotions, first.purchase_logs)))
        f.item_logs.write.mode("overwrite").parquet(f"{folder}/item_logs{suffix}.parquet")
        f.promotions.write.mode("overwrite").parquet(f"{folder}/promotions{suffix}.parquet")
        f.purchase_logs.write.mode("overwrite").parquet(f"{folder}/purchase_logs{suffix}.parquet")
    return folder
