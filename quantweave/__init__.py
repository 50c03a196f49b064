"""quantweave: portfolio analytics as Spark DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and a table folder)
and returns a lazy DataFrame, so one Spark job serves every ticker, portfolio,
window and parameter set at once.
"""

import sys as _sys

__version__ = "0.1.0"

# Grouped pandas functions defined in this package are shipped to Python
# workers by value, so executors need not have the package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
