"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.models import anomalies, forecast, fraud, inactivity, loan_rates, segments
from tillbook.plans import (
    deploying,
    file_loading,
    loading,
    merging,
    publishing,
    refreshing,
    repairing,
    scenarios,
)
from tillbook.quality import queries as quality
from tillbook.reports import queries as reports
from tillbook.streaming import (
    alerts,
    balances,
    cash_flow,
    customers,
    fraud_rate,
    ingestion,
)
from tillbook.views import queries as views

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in `modules` whose first parameters are `spark, data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = _discover_jobs(views, quality, reports)
BATCH_JOBS = _discover_jobs(
    loading,
    file_loading,
    merging,
    refreshing,
    repairing,
    publishing,
    deploying,
    scenarios,
)
STREAMING_JOBS = _discover_jobs(
    ingestion, balances, customers, cash_flow, fraud_rate, alerts
)
MODELS = _discover_jobs(fraud, inactivity, segments, loan_rates, forecast, anomalies)

JOBS = QUERIES | BATCH_JOBS | STREAMING_JOBS | MODELS
