"""Prepare text corpora and embeddings for language model training.

- Filtering and tagging: ``quality``, ``language_model``, ``licenses``.
- Deduplication: ``near_dedup``, ``sentence_dedup``, ``suffix_dedup``, ``embedding_dedup``.
- Tokenization and packing: ``bpe``, ``token_counts``, ``packing``.
- ``queries`` applies each of them to a directory of Parquet tables.

Document tables have an integer ``doc_id`` and a ``text`` column. Operators select their input
columns explicitly, so extra columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
