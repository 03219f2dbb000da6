"""Registry of the jobs that run on a directory of stored tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "plans.audience.jobs",
    "plans.audience.steps",
    "plans.ingest.jobs",
    "plans.ledger.jobs",
    "plans.maintenance.jobs",
    "plans.identity.jobs",
    "plans.quality.jobs",
    "plans.estimates.jobs",
    "plans.learning.jobs",
    "streaming.jobs",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(import_module(f"kinfold.{module}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
