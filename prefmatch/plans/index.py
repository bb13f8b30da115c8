"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from prefmatch.plans import (
    audits,
    cleaning,
    cycles,
    diagnostics,
    insights,
    maintenance,
    matches,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        matches,
        cycles,
        cleaning,
        diagnostics,
        maintenance,
        audits,
        insights,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
