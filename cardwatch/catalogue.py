"""Discovery of the warehouse's query entry points."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from cardwatch import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function of a `queries` module that takes `(spark, data_dir)`."""
    module_names = (
        module.name
        for package in (plans, streaming)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
