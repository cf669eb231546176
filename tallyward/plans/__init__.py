"""Predefined jobs: functions of `(spark, data_dir)` that read the input tables and return a DataFrame.

A plan only passes tables and settings to the library; the logic lives in the domain packages.
Time-dependent plans take `now` or `today`. Plans that write output take `output_dir`: reuse a
directory to resume from an earlier run, or omit it to create a new one under `spark.checkpoint.dir`.

Each `<PLAN>_SQL` constant is a DuckDB reference query for the plan's result with default settings. It is
written independently and as simply as possible, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

AREAS = (
    "campaigns",
    "metrics",
    "search",
    "cost",
    "budgets",
    "audit",
    "movement",
    "governance",
    "network",
    "catalog",
    "agents",
    "streams",
)


def all_plans() -> dict[str, Callable]:
    """Return all plan functions, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
