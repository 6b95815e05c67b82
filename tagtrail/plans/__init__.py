"""Built-in jobs that run on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs never modify the data directory. Jobs that persist output write it to a new directory under
`spark.checkpoint.dir` and read their result back from there.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is any public function defined in a public module of this package."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg and info.name[0] != "_"
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
