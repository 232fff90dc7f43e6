"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from spendlab.plans import (
    deliveries,
    diagnostics,
    exports,
    extract,
    lifecycle,
    model_input,
    monitoring,
    quality,
    spending,
    training,
    validation,
    volume,
)
from spendlab.streaming import ingestion, monitors

_MODULES = (
    exports,
    extract,
    volume,
    quality,
    spending,
    model_input,
    training,
    lifecycle,
    diagnostics,
    validation,
    monitoring,
    deliveries,
    ingestion,
    monitors,
)


def find_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions with leading parameters (spark, data_dir), by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = find_jobs(_MODULES)
