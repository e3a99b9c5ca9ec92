"""Reference SQL (DuckDB dialect) that states what some jobs return.

``head_*.sql`` name the raw feeds, ``mart_models.sql`` rebuilds every model
from them as common table expressions, and each ``<job>.sql`` selects a job's
result. They are written independently of the Spark plans and serve to test
them.
"""

from __future__ import annotations

from importlib import resources

FIRST = "head_first_delivery.sql"
BOTH = "head_both_deliveries.sql"

# Jobs whose SQL reads both deliveries appended.
_BOTH_DELIVERIES = {"full_mart_rebuild_combined", "item_dimension_refresh"}

# Jobs whose result equals another job's.
_SAME_AS = {
    "full_mart_build": "rep_category_performance",
    "full_mart_rebuild_combined": "rep_item_performance",
    "item_dimension_refresh": "dim_item",
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def names() -> list[str]:
    tails = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith(("head_", "mart_")))
    return tails + sorted(_SAME_AS)
