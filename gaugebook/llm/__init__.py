"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are processed whole. A task's memory use scales with its longest text, not with its partition size.
- Empty input produces an empty result with the usual schema.
- Duplicate rows each get their own result, unless the operator's purpose is deduplication.
- An output column replaces an input column of the same name. All other columns are unchanged.
- Results are deterministic regardless of partitioning and task retries.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
