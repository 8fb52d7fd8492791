"""Text corpus preparation for language model training.

* Ingestion: ``warc_source`` (with ``warc_format``) and ``web_archives``.
* Scoring: ``toxicity`` and ``quality``, with models fitted by ``training``.
* Near-duplicate detection: ``simhash`` and ``embedding_dedup``, which search within ``tiles``.
* Repeated text removal: ``line_chunks``, ``unit_dedup`` and ``suffix_dedup``, which all feed into ``spans``.
* Final processing: ``decontamination``, ``mixing``, and ``packing`` of ``tokens`` into sequences.
* Other training data: ``hard_negatives`` (with ``multi_index``) and ``conversations`` (with ``viterbi``).
* ``queries`` runs each operator on a table directory.

See ``documents`` for the input requirements shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
