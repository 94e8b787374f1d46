"""Operators for preparing language-model training text: cleaning, deduplicating, scoring and mixing documents.

Each module holds one operator with its own interface; ``queries`` applies them to the tables of one folder.
Documents are rows with an integer ``doc_id`` and a ``text``; every operator names the columns it reads as
parameters, takes only those, and ignores all others, so extra columns never clash.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors needn't have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
