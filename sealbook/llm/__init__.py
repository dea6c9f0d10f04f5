"""Prepare text corpora for language-model training: extract, filter, deduplicate, pack, shard.

Nothing else in the library imports this package. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
