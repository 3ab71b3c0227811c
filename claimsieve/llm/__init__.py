"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns it names. If it passes input columns through, a result column
overwrites any input column of the same name. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
