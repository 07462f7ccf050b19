"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Mixing also reads ``source``, the audit
reads ``source`` and ``lang``, and the prefix trie takes conversation turns. Unless documented otherwise, null text is
treated as empty, null is a valid id, duplicate rows are processed individually, extra columns are ignored regardless
of name, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
