"""Text preprocessing for LLM training: filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with each task: executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
