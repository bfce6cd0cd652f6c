"""Prepare text corpora for language model training: filtering, deduplication, redaction, counting and mixing.

Nothing else in the library depends on this package. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need numpy and pyarrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
