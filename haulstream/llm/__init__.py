"""Training data operators for crawled text: archive handling, filtering, deduplication, scanning and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
