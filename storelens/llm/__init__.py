"""Preparation of text corpora for language-model training: cleaning, sharding, mixing and token files.

Functions of this package that run inside tasks are sent along with them, so executors need
NumPy, pandas, PyArrow and, for the token jobs, tokenizers, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
