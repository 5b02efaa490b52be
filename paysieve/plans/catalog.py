"""Job registry, keyed by name: the public plan functions whose first parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paysieve.plans import (
    behaviour,
    curation,
    end_to_end,
    experiments,
    incremental,
    ingestion,
    marts,
    monitoring,
    operations,
    profiles,
    retraining,
    scoring,
    star_loads,
    streams,
)

MODULES = (
    end_to_end,
    ingestion,
    profiles,
    curation,
    star_loads,
    marts,
    behaviour,
    experiments,
    scoring,
    retraining,
    monitoring,
    operations,
    incremental,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
