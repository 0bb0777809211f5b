"""Discovery of jobs and reports, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from daymark import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_module_jobs(module: ModuleType, dir_param: str = "source") -> Jobs:
    """Return the jobs defined in a module.

    A job is a public function annotated to return a DataFrame, whose first parameter is ``spark`` and whose
    second is named by ``dir_param`` (``source`` or ``output``).
    """
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", dir_param]
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_public_definition
            and has_job_params
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def discover_jobs(dir_param: str = "source") -> Jobs:
    """Return the jobs from all modules under ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= discover_module_jobs(import_module(module.name), dir_param)
    return jobs


def get_table_commands() -> Jobs:
    """Return the commands that query or maintain tables in an output directory and need no input tables."""
    return discover_jobs("output")
