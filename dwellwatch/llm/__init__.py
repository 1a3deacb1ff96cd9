"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

The operators take and return DataFrames. `queries` applies each one to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
