"""Operators that turn a web crawl into training data for language models.

Documents are rows with `doc_id`, `text` and `source`; pages are rows with `page_id`, `url` and `html`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
