"""Text corpus preparation for language model training: filtering, deduplication, scrubbing, mixing and output.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. Every input row gets its own result, including duplicate rows.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect how a document is evaluated. Added columns replace existing ones of the same name.

Nothing else in the library depends on this package.
"""
