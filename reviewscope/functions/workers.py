"""Shipping Python task code to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the module's functions by value inside Spark tasks.

    Python workers then run the Arrow-batched task code without the package
    being installed on every executor.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
