"""Prepare text corpora for training language models: filter, deduplicate, score, mix and shard.

Unless documented otherwise, an operator takes ``docs`` with a bigint ``doc_id`` and a string
``text`` and ignores other columns, regardless of their names. Operators that drop or repeat
documents return all input columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
