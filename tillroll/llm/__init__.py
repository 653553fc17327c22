"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` (long) and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row gets its own result, and null IDs sort last in ties.
- Empty input produces an empty result with the usual schema.
- Extra columns, regardless of name, are ignored by reports and passed through by filters.
"""
