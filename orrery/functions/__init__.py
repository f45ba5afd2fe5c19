"""Column expressions and worker-side helpers."""

import pickle
import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Grouped steps (``applyInPandas``) run functions from this package on the
    executors; pickling them by value means the executors need only PySpark,
    NumPy and pandas, not an installed copy of this package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value`` for use on workers, and return a function that gives it there.

    A plain broadcast pickles objects by reference to their module, which the
    workers may lack. Each worker process unpickles the value once.
    """
    from pyspark import cloudpickle

    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get() -> Any:
        if not hasattr(data, "unpickled"):
            data.unpickled = pickle.loads(data.value)
        return data.unpickled

    return get


ship_by_value(__name__)
