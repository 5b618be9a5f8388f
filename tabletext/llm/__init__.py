"""Preparation of training text for language models: language identification,
de-duplication, decontamination, quality and URL rules, mixing, sharding and
chat formatting, each as Spark jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
