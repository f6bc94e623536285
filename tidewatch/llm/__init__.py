"""Operators that turn raw text corpora into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; shipping them by value spares an installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
