"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package.
"""

import wardlight
from wardlight.operators.partitioning import register_pickle_by_value

register_pickle_by_value(wardlight.__name__)
