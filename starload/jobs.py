"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starload.maintenance import (
    compaction,
    corrections,
    derived_tables,
    history,
    repairs,
    retention,
)
from starload.mining import baskets, centrality, duplicates, same_person
from starload.models import (
    categories,
    demand,
    promotions,
    recommendations,
    repeat_purchases,
    segments,
)
from starload.plans import load_jobs, previews, restart_drill, staging_jobs, steps
from starload.quality import (
    before_loading,
    constraints,
    deliveries,
    monitoring,
    natural_keys,
)
from starload.reports import customers, products, sales, stores
from starload.sketches import estimates, key_filter
from starload.streaming import ingest, prices, shoppers, totals

Job = Callable[..., DataFrame]

_MODULES = (
    *(load_jobs, steps, staging_jobs, restart_drill, previews),
    *(constraints, deliveries, natural_keys, before_loading, monitoring),
    *(corrections, repairs, history, derived_tables, retention, compaction),
    *(sales, products, stores, customers),
    *(baskets, centrality, duplicates, same_person),
    *(ingest, totals, shoppers, prices),
    *(estimates, key_filter),
    *(segments, recommendations, repeat_purchases, demand, categories, promotions),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in a module that take ``(spark, location)`` and return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "location"]
        and inspect.signature(member, eval_str=True).return_annotation is DataFrame
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
