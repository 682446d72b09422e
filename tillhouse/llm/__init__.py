"""Prepare a text corpus for language-model training: scan, filter, deduplicate and tokenise it.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Nothing else in the
library depends on this package.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle the library by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tillhouse)
