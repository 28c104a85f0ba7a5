"""Prepare text for training language models: filter, deduplicate, score and mix documents.

Operators take a DataFrame of documents with a ``doc_id`` and a ``text``, or of pages with a
``page_id``, a ``url`` and an ``html``. Unless its docstring says otherwise, an operator

* treats null text as an empty string, and a null id as an ordinary id,
* returns empty output for empty input,
* ignores other columns; if it passes them through, its output overwrites any of the same name.

Most operators run Spark jobs eagerly and materialize their results in the shared directory
``spark.checkpoint.dir``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
