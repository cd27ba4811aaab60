"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. A word is a sequence of characters other than ASCII
whitespace. Operators that add columns preserve the input columns, except those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
