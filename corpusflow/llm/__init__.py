"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface, and a function
``(spark, base_dir) -> DataFrame`` that applies it to a folder of tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship these modules with the tasks, so that executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
