"""Operators that turn a text corpus into training data for language models.

Nothing else in feedtide imports this package. `feedtide.llm.plans` applies each operator to a
dataset folder.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
