"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

All text operators follow these conventions:

- They read ``doc_id`` and ``text``. Other columns may have any name and never affect the result.
- Null text is treated as empty. Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
