"""Registry of queries by name. A query is a function of `(spark, data_dir)` that returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from draftmill.plans import late_rows
from draftmill.plans.basketball import queries as basketball
from draftmill.plans.feeds import queries as feeds
from draftmill.plans.football import queries as football
from draftmill.plans.leagues import queries as leagues
from draftmill.plans.learning import queries as learning
from draftmill.plans.quality import queries as quality
from draftmill.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        basketball,
        football,
        late_rows,
        leagues,
        quality,
        learning,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and function.__annotations__["return"] is DataFrame
    and not name.startswith("_")
}
