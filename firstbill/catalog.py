"""Registry of the jobs available from the CLI."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job and return it unchanged. A job takes a SparkSession, a data directory and keyword options."""
    _JOBS[function.__name__] = function
    return function


def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package in map(import_module, ("firstbill.plans", "firstbill.streaming")):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
