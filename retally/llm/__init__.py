"""Text corpus preparation for language model training: scoring, filtering, deduplication and mixing.

Documents have an integer ``doc_id`` and a ``text``; web pages have a ``page_id``, a ``url`` and
``html``. Operators that *add* columns overwrite any with the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
