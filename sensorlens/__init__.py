"""sensorlens: anomaly analytics for hourly sensor readings on Apache Spark.

The library turns landed logger lines into typed hourly readings, scores them
with an isolation-forest detector, and derives the tables behind an
air-quality monitoring dashboard: filtered views, summaries, histograms,
box statistics, correlations, rankings and exports.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions (UDF bodies, decoders) to executors by value,
# so Python workers need only PySpark, NumPy and pandas, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
