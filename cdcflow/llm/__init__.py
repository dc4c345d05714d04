"""Text corpus preparation for language-model training: deduplication, filtering and tokenisation.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Each documents
its own handling of empty texts and ties, and all follow these conventions:

* Other columns are ignored, regardless of their names. Filters pass them through unchanged.
* Null text is treated as empty. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* There is one output row per input row. Rows with the same id and text count as one document and
  get the same result. Rows with the same id but different texts are separate documents, ordered by
  text hash. Null ids sort last.
* Deduplication filters return one row per document. If a document's rows differ in other columns,
  the row whose values sort first as a string is kept.
"""
