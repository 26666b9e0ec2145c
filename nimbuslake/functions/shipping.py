"""Executors run Python UDFs after unpickling them. Functions from modules
registered here are pickled by value, so executors need no copy of this
package installed; only its third-party dependencies."""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
