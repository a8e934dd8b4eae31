"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is passed through like any other, and duplicate rows produce one result per occurrence;
- other columns are ignored regardless of name, and operators that return documents preserve them unchanged;
- ties are broken by id or content hash, so results do not depend on row order or partitioning;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
