"""LLM training data preparation: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``; ``jobs`` runs them on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
