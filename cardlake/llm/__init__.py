"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

All operators follow the same conventions. Words are delimited by ASCII whitespace (space, and tab through carriage
return), and lines by line feeds. Documents are ordered by ``doc_id``, so "earlier" means a lower id. Empty input
produces empty output with the usual schema. Operators ignore columns they do not reference; when such columns are
passed through, result columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
