"""Predefined pipelines that run against a dataset directory.

A plan takes a SparkSession and the directory, applies library functions to its tables, and
returns a DataFrame. Plans that write data use a new subdirectory of `spark.checkpoint.dir`,
and streaming plans run until all of their input has been processed.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "data_dir"]:
                plans[name] = function
    return dict(sorted(plans.items()))
