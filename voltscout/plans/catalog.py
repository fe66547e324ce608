"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from voltscout.plans import (
    cleaning,
    clustering,
    coverage,
    files,
    market,
    network,
    quality,
    ranking,
    report,
    sales,
    scrapes,
    updates,
)

JOB_MODULES = (
    cleaning,
    quality,
    market,
    sales,
    ranking,
    network,
    coverage,
    clustering,
    report,
    files,
    scrapes,
    updates,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }
