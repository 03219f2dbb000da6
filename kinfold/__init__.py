"""Consolidate customers, ledgers and income estimates from heterogeneous legacy sources with PySpark."""

import sys

from pyspark import cloudpickle

from kinfold.session import build_session
from kinfold.settings import Thresholds
from kinfold.sources.tables import StoredTables

__all__ = ["StoredTables", "Thresholds", "build_session"]

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
