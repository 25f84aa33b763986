"""LLM training data preparation: filtering, deduplication, repair, tokenization, packing and manifests.

A document is a row with an integer `doc_id` and a string `text`. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
