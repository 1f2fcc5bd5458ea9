"""Operators for preparing text corpora for language-model training.

Tasks carry the functions of this package with them, so executors need
numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
