"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenising and packaging.

Each operator's docstring lists its required input columns, such as ``doc_id`` and ``text``. Nothing else
in the library depends on this package.
"""
