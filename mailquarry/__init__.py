"""Mail archive analytics on Apache Spark.

Provides mailbox statistics, time profiles, TF-IDF keywords and search, author sentence
extraction, and trigram models for text generation and scoring. See the README for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
