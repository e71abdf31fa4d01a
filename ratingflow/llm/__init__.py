"""Operations on text corpora for training language models: cleaning, removing
duplicates, scoring, mixing, redacting and archiving documents.

Operators take and return DataFrames of documents (``doc_id``, ``text`` and any
other columns). Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage that run on executors are sent there whole, so the
# library needs to be installed only where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
