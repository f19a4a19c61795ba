"""Column functions for incoming add/ship requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpulse.schemas import PRICE

# Validation errors, in the order the checks run; the first failing one wins.
MALFORMED = "malformed"
REQUEST_TYPE = "request_type"
PRICE_ERROR = "price"
QUANTITY = "quantity"
ERRORS = (MALFORMED, REQUEST_TYPE, PRICE_ERROR, QUANTITY)


def normalize_request(text: Column) -> Column:
    """'ADD' or 'SHIPPING' when ``text`` equals one ignoring case, else null.

    Blanks are not trimmed: ' ADD' is not a request type.
    """
    up = F.upper(text)
    return F.when(up.isin("ADD", "SHIPPING"), up)


def round_price(price: Column) -> Column:
    """Two-place decimal of a double, half-even on its exact binary value.

    ``format_number`` with a fixed pattern rounds the exact binary expansion
    half-to-even (2.675 is stored just below the tie and gives 2.67; 0.125 is an
    exact tie and gives 0.12).  Values that do not fit ``decimal(18,2)``, NaN
    and infinities give null.
    """
    return F.call_function("format_number", price, F.lit("0.00")).try_cast(PRICE)


def quantity_from_text(text: Column) -> Column:
    """A JSON quantity given as a number or as a string of digits."""
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast("long"))


def request_error(request: Column, price_rounded: Column, quantity: Column) -> Column:
    """The first failing check among request type, price and quantity, or null."""
    return (
        F.when(request.isNull(), F.lit(REQUEST_TYPE))
        .when(price_rounded.isNull(), F.lit(PRICE_ERROR))
        .when(quantity.isNull(), F.lit(QUANTITY))
    )
