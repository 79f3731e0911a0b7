"""Column profiling on Spark, with partial aggregates that can be stored and merged."""

import sys

from pyspark import cloudpickle

from fieldgauge.operators.catalog import profile_catalog
from fieldgauge.operators.custom import Aggregate, apply_aggregate, apply_aggregates
from fieldgauge.operators.profile import (
    finish_tally,
    merge_tallies,
    profile,
    profile_table,
    tally,
)
from fieldgauge.operators.spec import ProfileSpec
from fieldgauge.plans.workspace import scratch_scope

# Pickle the few functions that run in Python workers by value, so this package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Aggregate",
    "ProfileSpec",
    "apply_aggregate",
    "apply_aggregates",
    "finish_tally",
    "merge_tallies",
    "profile",
    "profile_catalog",
    "profile_table",
    "scratch_scope",
    "tally",
]
