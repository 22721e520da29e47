"""Discovery of the library's queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from topupwatch import jobs, models, plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``(spark, data_dir)``, by name."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                leading_params = list(inspect.signature(function).parameters)[:2]
                if is_public_definition and leading_params == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
