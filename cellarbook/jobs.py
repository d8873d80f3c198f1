"""Registry of jobs that run on an archive folder.

A job is a function that takes a SparkSession and the folder. Jobs that write exports or quarantine tables also take
``output``, the destination store, where they overwrite previous results. It defaults to a scratch store.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "plans.queries",
    "plans.steps",
    "logs.queries",
    "catalog.queries",
    "prices.queries",
    "trades.queries",
    "sales.queries",
    "inventory.queries",
    "gateway.queries",
    "models.queries",
    "streaming.queries",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, folder)`` functions defined in the job modules, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
    )
