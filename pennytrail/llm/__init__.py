"""Operators that prepare a text corpus for language-model training.

Documents are rows with `doc_id` and `text` columns. Ids may be null or duplicated, and null text is
treated as empty. Other columns pass through unless an output column of the same name replaces them.
"""

from pyspark import cloudpickle

import pennytrail

# Pickle functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(pennytrail)
