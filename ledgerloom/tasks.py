"""Shipping task-side Python functions to executors.

Functions that run inside Spark tasks (``mapInArrow``, ``applyInPandasWithState``)
are pickled by value, so executors need only pyspark, pyarrow and pandas, not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickles the functions of ``module_name`` by value for executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
