"""Operators that turn crawled documents into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text``, or of pages with ``url`` and ``html``.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text of any length is processed without truncation;
- null and duplicate IDs are passed through, and duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema;
- extra columns are ignored, or passed through unchanged by operators that return the input rows,
  regardless of their names. A column is overwritten only if it shares a name with a documented output.

Nothing else in the library depends on this package.
"""
