"""Prepare and score language-model safety evaluations on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. ``plans`` and ``streaming`` compose them into jobs that run on a data folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
