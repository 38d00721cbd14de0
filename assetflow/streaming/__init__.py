"""Structured Streaming forms of the live jobs and of the capture job."""

import sys

from pyspark import cloudpickle

# Stateful processors travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
