"""A Spark warehouse for yearly public statistics: load, merge, audit and analyse indicator data."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side Python helpers by value so they ship with their tasks and only the submitting machine
# needs the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
