"""Operators that prepare training data for language models.

* Filtering: ``quality``, ``urls``, ``licenses`` and ``decontamination``.
* Deduplication: ``simhash``, ``substrings`` and ``embeddings``.
* Output: ``chat``, ``tokenization`` and ``shards``.

Documents are rows with an integer id and a text column, by default ``doc_id`` and ``text``. Other
columns may have any name. Columns added by an operator overwrite input columns of the same name.
Operators that decode text replace invalid UTF-8 bytes with U+FFFD.
Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
