"""Operators that prepare a text corpus for training a language model.

Operators read `doc_id` (an integer) and `text` from a DataFrame of documents. Unless documented
otherwise, they all follow these rules:

- Null text is treated as empty, and long text is never truncated.
- Null ids sort last. Duplicate rows or ids are treated as separate documents.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored. When passed through, they are overwritten by results of the same name.

Nothing else in the library depends on this package. It is pickled by value, so its code is shipped
to executors with each task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
