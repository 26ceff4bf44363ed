"""Training-data operators for text corpora: tokens, mixing, quality, toxicity, packing, near-duplicates, privacy, language.

Each module holds one operator with its own interface, and the job that runs it over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to executors whole, so that only the driver needs the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
