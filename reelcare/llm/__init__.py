"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and archives.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Ids may be duplicated
or missing, null text is treated as empty, and empty input produces an empty result. When an operator passes
its input columns through, result columns overwrite input columns of the same name. No other column names
are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
