"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- ids may be null or duplicated, and every input row gets its own result;
- empty input produces an empty result with the usual schema;
- extra columns are never read, and are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need tillbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
