"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless noted otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Extra
columns may have any name. When an operator passes input columns through, its outputs replace any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
