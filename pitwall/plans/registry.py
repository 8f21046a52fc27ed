"""Registry of entry points by name, used by the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

SUBJECTS = (
    "ingest",
    "standings",
    "careers",
    "laps",
    "teammates",
    "quality",
    "corrections",
    "staff",
    "models",
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subject's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"pitwall.plans.{name}.queries") for name in SUBJECTS
    )
    return get_public_functions(modules)


def get_public_functions(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
