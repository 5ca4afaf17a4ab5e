"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Each input row is a separate document, even if its id is null or the row is a duplicate.
- *Corpus order* is ascending ``doc_id`` with nulls last. A hash of the text breaks ties.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
