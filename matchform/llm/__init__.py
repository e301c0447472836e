"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty, empty input
produces empty output, and each duplicate row gets its own output row. Columns added by an operator overwrite input
columns of the same name. All other columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the text helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
