"""Alert and audit-line texts.

The wording is part of the alert topic's record format: consumers match
on it, so it is kept exactly, including spacing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert messages per window kind (item id, then count).
TUMBLING_MESSAGE = (
    "Within 20 seconds and rejected times>=10, Tumbling Window captured rejected "
    "inventory transactions as itemId %s Count %d"
)
HOPPING_MESSAGE = "Hopping Window captured Potential Fraud Alerts as itemId %s Count %d"

# Audit lines logged for every alert (item id, then count).
TUMBLING_AUDIT = (
    "Within 20 seconds and rejected times>=10 ,Tumbling Window captured rejected "
    "inventory transactions as itemId %s,  Count %d"
)
HOPPING_AUDIT = (
    "Peek Within 20 seconds and rejected times>=10 ,Hopping Window captured rejected "
    "inventory transactions as itemId %s,  Count %d"
)

MESSAGES = {"tumbling": TUMBLING_MESSAGE, "hopping": HOPPING_MESSAGE}
AUDITS = {"tumbling": TUMBLING_AUDIT, "hopping": HOPPING_AUDIT}


def by_kind(kind: Column, templates: dict, item_id: Column, count: Column) -> Column:
    """Fill the template of each row's window kind with item id and count."""
    expr = None
    for name, template in templates.items():
        text = F.format_string(template, item_id, count)
        expr = F.when(kind == name, text) if expr is None else expr.when(kind == name, text)
    return expr
