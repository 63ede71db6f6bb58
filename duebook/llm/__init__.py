"""Operators that turn a raw text corpus into training data for a language model.

Each operator takes DataFrames and returns a DataFrame. Added columns replace input columns of the
same name, and all other columns pass through unchanged. Nothing else in the library depends on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
