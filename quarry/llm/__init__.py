"""Preparing text corpora for language-model training: archives, duplicates, quality, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent with their code, so this package need only be
# installed where the driver runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
