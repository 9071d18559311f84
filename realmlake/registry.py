"""Discover jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from realmlake import jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``realmlake.jobs``, keyed by name. Modules ending in ``_sql`` are skipped."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(jobs.__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: job
        for module_name in module_names
        for name, job in get_module_jobs(
            import_module(f"{jobs.__name__}.{module_name}")
        ).items()
    }
