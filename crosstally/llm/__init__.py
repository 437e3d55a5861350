"""Operators that turn web crawl data into training text for language models.

Nothing else in the library imports this package. ``jobs`` applies each operator to a directory of
tables, and ``corpus`` defines the document key.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
