"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- A corpus is a DataFrame with ``doc_id`` and ``text``. A *document* is a distinct pair of the two, so
  duplicate rows count once in every statistic and all get the same result. Rows with a null or
  non-unique id are distinguished by their text.
- Other columns pass through. An output column overwrites an input column of the same name.
- Intermediate results are stored in ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
