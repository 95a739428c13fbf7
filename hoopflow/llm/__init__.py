"""Jobs that prepare text for training language models: cleaning, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Executors receive this package's functions with the job, so they need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
