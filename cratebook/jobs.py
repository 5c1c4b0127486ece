"""Job discovery for the CLI and schedulers.

A job is a public function in `plans`, `streaming` or `models` whose first two parameters are
`spark` and `data_dir`. New jobs are discovered automatically and need no registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from cratebook import models, plans, streaming

Job = Callable[..., DataFrame]


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all discovered jobs, keyed and sorted by name."""
    jobs_by_name = {
        name: function
        for module in _iter_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(jobs_by_name.items()))
