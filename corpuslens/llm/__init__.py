"""Prepare a document corpus as training data for language models.

``toxicity``, ``url_filter``, ``secret_scan``   content filtering and secret redaction
``simhash``                                     near-duplicate detection
``mixing``, ``sharding``                        source weighting and shard assignment
``token_counts``, ``bpe``                       token counting and tokenization
``exact_search``, ``tree_search``               nearest-neighbour search over embeddings
``jobs``                                        jobs that run these on a collection's tables

Every operator takes its input column names as arguments and accepts additional columns.
An output column overwrites any input column with the same name.
Text is never truncated, and empty input produces an empty result.
Nothing else in the library depends on this package.
"""
