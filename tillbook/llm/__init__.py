"""Text preprocessing for language model training: filtering, deduplication, redaction and mixing.

The retail packages do not depend on this one. Its operators run numpy on Arrow batches inside Spark
tasks, so executors need numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
