"""Parsing of raw text: UTC time strings, item payloads and order baskets.

Everything is parsed with one ``from_json`` per column and with leaves read as
text, then converted with ``try_cast`` so that quoted numbers, numbers and
junk are told apart the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The item payload, with every scalar leaf read as text.
PAYLOAD_SCHEMA = (
    "struct<time_item_created_in_source_utc:string, brand_name:string, item_category:string, "
    "name:array<struct<lang:string,value:string>>, "
    "price_attributes:array<struct<product_base_price:string,vat_rate_in_percent:string>>, "
    "weight_in_grams:string>"
)

# One basket entry; item_count may arrive quoted, so it is read as text.
BASKET_SCHEMA = "array<struct<item_count:string,item_key:string>>"

UNKNOWN_BRAND = "unknown_brand"

# A full date and time with up to 6 fraction digits, in UTC.
UTC_TIME_FORM = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? ?Z$"


def utc_time(col: Column | str, what: str) -> Column:
    """Text like ``2023-03-14 12:43:40.317 Z`` as a UTC timestamp.

    Fails the job on text of any other form, such as a time or year alone,
    whatever the ANSI setting.
    """
    raw = F.col(col) if isinstance(col, str) else col
    ts = F.when(raw.rlike(UTC_TIME_FORM), raw.try_cast("timestamp"))
    return F.when(raw.isNotNull() & ts.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw))
                  ).otherwise(ts).cast("timestamp")


def strict_long(col: Column, what: str) -> Column:
    """Whole-number text as a long; fails the job on anything else."""
    value = col.try_cast("long")
    return F.when(col.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"bad {what}: "), col))
                  ).otherwise(value).cast("long")


def parsed_payload(col: Column | str = "payload_json") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, PAYLOAD_SCHEMA)


def payload_price(payload: Column) -> Column:
    """Price of the first price entry; NULL when absent, non-numeric or NaN."""
    value = F.get(payload["price_attributes"], 0)["product_base_price"].try_cast("double")
    return F.when(~F.isnan(value), value)


def payload_vat(payload: Column) -> Column:
    return F.get(payload["price_attributes"], 0)["vat_rate_in_percent"].try_cast("long")


def payload_english_name(payload: Column) -> Column:
    """Value of the first name entry whose language is exactly ``en``."""
    english = F.filter(payload["name"], lambda n: n["lang"] == F.lit("en"))
    return F.get(english, 0)["value"]


def price_class(price: Column) -> Column:
    return (F.when(price.isNull(), "missing")
            .when(price < 0, "negative")
            .when(price > 0, "positive")
            .otherwise("zero"))


def price_text(price: Column) -> Column:
    """Shortest decimal text of a price, without exponent and trailing ``.0``."""
    plain = price.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", "")
    fallback = F.regexp_replace(price.cast("string"), "\\.0$", "")
    return F.coalesce(trimmed, fallback)


def basket_entries(col: Column | str = "item_basket_description") -> Column:
    """The basket as an array of (item_count text, item_key); empty when the text
    is NULL, empty or not a JSON array."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike("^\\s*\\["), F.from_json(c, BASKET_SCHEMA))
    return F.coalesce(parsed, F.array().cast(BASKET_SCHEMA))
