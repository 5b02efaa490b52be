"""Text corpus preprocessing for language-model training: filtering, scoring, deduplication, formatting and packing.

Operators take a DataFrame with `doc_id` (integer) and `text` columns. Unless documented otherwise, they return every
input row with their output columns added. Input columns with the same name are overwritten; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
