"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenisation.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text``.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
