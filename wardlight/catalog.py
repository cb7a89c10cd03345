"""Discover the jobs defined in :mod:`wardlight.plans`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in ``plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_job(function):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    spec = inspect.getfullargspec(function)
    return (
        not function.__name__.startswith("_")
        and spec.args == ["spark", "data_dir"]
        and spec.annotations.get("return") is DataFrame
    )
