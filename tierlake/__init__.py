"""tierlake: composable PySpark operators and jobs for document-store exports.

The library turns nested JSON exports of a membership community (members, posts,
comments, poll ballots) into raw, bronze and silver tables and answers support,
engagement and poll reports over them.  Every data-sized step is a Spark job:
operators are ``DataFrame -> DataFrame`` functions, and only sources, sinks and
quality gates trigger actions.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, mapInPandas)
# are shipped by value, so executors need no installed copy of the library.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
