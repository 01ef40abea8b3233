"""Predefined queries over a directory of input tables.

Except in the helper modules, every public function takes ``(spark, data_dir)``, recomputes its
result from the input tables and returns a DataFrame. Plans write their output to scratch space.
To persist it, pass ``keep_path`` where supported, or call the underlying job in
:mod:`pagetrawl.jobs` or :mod:`pagetrawl.streaming` with your own paths.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]
_HELPER_MODULES = ("inputs", "sql")


def all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by function name."""
    names = [module.name for module in pkgutil.iter_modules(__path__)]
    modules = [
        import_module(f"{__name__}.{name}")
        for name in names
        if name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
