"""Operators that turn a table of raw documents into training data for language models.

Each module holds one operator with a general interface on DataFrames; ``queries`` applies
them to a folder of tables.  Documents have at least the columns ``doc_id`` and ``text``.
Other columns are ignored unless an operator names them.
"""

import sys

from pyspark import cloudpickle

# Task functions of this package travel by value, so executors need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
