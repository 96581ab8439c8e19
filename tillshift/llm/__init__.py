"""Prepare a text corpus for language model training: filtering, deduplication, mixing and packaging.

Nothing else in the library depends on this package. Its operators handle edge cases consistently:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- An empty table produces an empty result with the usual schema.
- Only the columns named in the call are read. Pass-through columns keep their values regardless of
  their names, unless a name collides with one of the operator's output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
