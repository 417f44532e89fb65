"""Propensity scoring, cohort matching and model comparison on Spark.

The package turns an append-only cohort extract and stored model scores into
matched cohorts and model-comparison tables.  Every operator takes and returns
Spark DataFrames; column names are arguments and the study's conventions are
the defaults.

Sub-packages:

* ``sources``   – table readers and writers (Parquet, CSV lines, JDBC, catalog).
* ``functions`` – column expressions shared by the operators.
* ``operators`` – the relational and statistical building blocks.
* ``plans``     – complete jobs over a folder of input tables.
* ``streaming`` – incremental versions of the cohort and score jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Grouped-map and map-in-pandas functions of this package are shipped to the
# Python workers by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
