"""Job registry. A job is a public function that takes a session and a ``source`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfmark.learning import forecast, risks, segments, suggestions
from shelfmark.mining import queries as mining
from shelfmark.plans import (
    corrections,
    creation,
    desk,
    exchange,
    fining,
    importing,
    loading,
    periods,
    publishing,
    repairs,
)
from shelfmark.quality import queries as quality
from shelfmark.reports import queries as reports
from shelfmark.streaming import circulation, demand, intake, visits
from shelfmark.synthetic import jobs as synthetic

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        creation,
        importing,
        loading,
        corrections,
        repairs,
        desk,
        fining,
        periods,
        publishing,
        exchange,
    ),
    *(reports, quality, mining, synthetic),
    *(intake, circulation, demand, visits),
    *(risks, segments, suggestions, forecast),
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
