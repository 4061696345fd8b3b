"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenisation.

The warehouse does not depend on this package. ``queries`` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
