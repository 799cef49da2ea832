"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package. Its operators share these conventions:

- They read the columns ``doc_id`` and ``text`` (``html`` for pages, ``vec_id`` and ``embedding`` for vectors).
- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- Operators that add columns preserve all others, and overwrite any input column with the same name as an output.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
