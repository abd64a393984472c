"""Serialization helper for shipping Python code to executors with their tasks."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
