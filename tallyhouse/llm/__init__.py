"""Operators that turn a corpus of documents into training data for language models.

Every operator takes the names of its input columns and ignores all other columns. An output column
replaces an existing column of the same name. Null text is treated as an empty string, and invalid
UTF-8 bytes as the Unicode replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
