"""Training data preparation for language models: extraction, filtering, deduplication, search and packing.

Every operator takes and returns DataFrames. Spark handles partitioning and shuffling, and tasks process bounded
Arrow batches with NumPy. `queries` applies each operator to a directory of tables. See README.md in this directory
for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors. They still need NumPy, PyArrow and tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
