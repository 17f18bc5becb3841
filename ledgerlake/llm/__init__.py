"""Preparation of text corpora for language-model training.

One module per operator (language identification, near-duplicate detection,
benchmark decontamination, secret scanning, packing, ...). Operators take and
return DataFrames; ``queries`` applies them to the tables of a data folder.

Rules that all operators share: columns that an operator does not name are
ignored, a null text is an empty text, repeated rows each get their own
result row, and an empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
