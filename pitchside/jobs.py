"""Job registry. A job is a public function in a job module that takes ``spark, data_dir`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from pitchside import plans, streaming


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    local_functions = [
        (name, func) for name, func in functions if func.__module__ == module.__name__
    ]
    return {
        name: func
        for name, func in local_functions
        if not name.startswith("_") and _is_job(func)
    }


def _discover_jobs(
    package: ModuleType,
) -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        yield from get_module_jobs(importlib.import_module(module_info.name)).items()


JOBS = dict(sorted([*_discover_jobs(plans), *_discover_jobs(streaming)]))
