"""Registry of built-in queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

from inspect import getmembers, isfunction

from talentlake.analytics import queries as reports
from talentlake.models import queries as models
from talentlake.network import queries as network
from talentlake.plans import queries as jobs
from talentlake.streaming import queries as streams

QUERIES = {
    name: query
    for module in (jobs, streams, reports, network, models)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
