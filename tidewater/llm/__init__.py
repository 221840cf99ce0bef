"""Operators that prepare training data for language models: filtering,
deduplication, mixing, packing and vector search over large text corpora."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these modules along, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
