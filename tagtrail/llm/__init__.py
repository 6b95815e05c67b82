"""Text corpus preparation for language models: filtering, deduplication, tokenization, packing and vector search.

Nothing else in the library depends on this package. `queries` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
