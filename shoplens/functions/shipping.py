"""Ship Python helpers with the tasks that call them.

Modules whose functions run inside Spark tasks (Pandas UDFs, ``mapInPandas``)
register themselves here, so the functions are serialized by value and the
executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
