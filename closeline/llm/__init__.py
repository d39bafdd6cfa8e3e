"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they return one row
per input row, including duplicate rows and null ids. Other columns pass through, but are overwritten
if they share a name with an output column. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and pyarrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
