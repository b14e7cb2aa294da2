"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding.

Nothing else in the library imports this package.

Document operators take a DataFrame with ``doc_id`` and ``text``. Operators that add columns
preserve the input columns, but overwrite any with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Ship this code with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
