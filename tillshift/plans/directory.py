"""Query registry used by the CLI and other callers to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillshift.plans.analysis import queries as analysis
from tillshift.plans.customers import queries as customers
from tillshift.plans.diagnostics import queries as diagnostics
from tillshift.plans.estimates import queries as estimates
from tillshift.plans.exploration import queries as exploration
from tillshift.plans.impact import queries as impact
from tillshift.plans.loading import queries as loading
from tillshift.plans.lookups import extracts, fields, summaries
from tillshift.plans.streams import queries as streams

_TOPIC_MODULES = (
    analysis,
    loading,
    exploration,
    impact,
    diagnostics,
    customers,
    estimates,
    streams,
)
_LOOKUP_MODULES = (fields, extracts, summaries)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_TOPIC_MODULES, *_LOOKUP_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
