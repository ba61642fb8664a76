"""Registry of plans by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

import chartlake.plans


@dataclass(frozen=True)
class Plan:
    """A function taking (spark, data_dir), with reference SQL if its result is deterministic."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        return inspect.getdoc(self.run)

    @property
    def summary(self) -> str:
        return self.description.splitlines()[0]


def all_plans() -> dict[str, Plan]:
    """Discover this package's public (spark, data_dir) functions and their `<NAME>_SQL` queries."""
    plans = {}
    for module_info in pkgutil.iter_modules(
        chartlake.plans.__path__, "chartlake.plans."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_plan_params = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_plan_params and not name.startswith("_"):
                plans[name] = Plan(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return plans
