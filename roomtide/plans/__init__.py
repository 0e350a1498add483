"""Ready-made jobs and reports.

Every plan is a function of a session and a folder of tables that returns a DataFrame. Keyword arguments change
its defaults. A plan that writes takes ``lake_dir``, and without it works in a new shared folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.plans import analytics, detection, models, monitoring, panels, streams

PLAN_MODULES = (analytics, panels, monitoring, detection, streams, models)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Every plan by name."""
    return {
        name: plan
        for area in PLAN_MODULES
        for name, plan in vars(area).items()
        if inspect.isfunction(plan)
        and plan.__module__ == area.__name__
        and not name.startswith("_")
    }
