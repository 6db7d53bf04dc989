"""Shipping Python functions to executors.

Functions that run inside tasks (``mapInPandas``, ``applyInPandas``) are
pickled by value, so executors need only pyspark, numpy and pandas, not
this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickles the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
