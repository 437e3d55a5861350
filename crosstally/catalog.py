"""Job registry: the public functions of the ``jobs`` modules, indexed by area and name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans.ingestion",
    "plans.modelling",
    "plans.refresh",
    "plans.profiling",
    "plans.quality",
    "plans.pricing",
    "plans.reports",
    "plans.wallets",
    "plans.learning",
    "streaming",
)


def get_jobs_by_area() -> dict[str, dict[str, Job]]:
    """Return jobs grouped by area, in definition order."""
    return {
        package.rpartition(".")[2]: get_package_jobs(package) for package in _PACKAGES
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for jobs in get_jobs_by_area().values() for name, job in jobs.items()
    }


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"crosstally.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
