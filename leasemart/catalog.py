"""Query and job discovery: finds public functions whose only required parameters are `spark` and `source_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "jobs", "streaming", "reports", "audits", "models", "trace")


def library_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries in the given packages, keyed by name. Defaults to all query packages."""
    modules = [
        importlib.import_module(module.name)
        for package in (
            importlib.import_module(f"leasemart.{name}")
            for name in packages or QUERY_PACKAGES
        )
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_query_signature(function)
    }


def _has_query_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source_dir"]
