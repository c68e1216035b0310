"""Preparation of language-model training text: one module per operator."""

import sys

from pyspark import cloudpickle

# Task code travels with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
