"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text` column. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null `doc_id` are dropped, because the output could not reference them;
- other columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
