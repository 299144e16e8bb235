"""Corpus preparation for LLM training: filtering, deduplication, auditing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All
operators that return documents follow these rules, in addition to those in their own docstrings:

- Texts are processed in full, and a null text is treated as having no words.
- Duplicate rows produce duplicate results. Rows sharing a ``doc_id`` are each evaluated on their
  own text.
- Other columns pass through, but an output column overwrites an input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
