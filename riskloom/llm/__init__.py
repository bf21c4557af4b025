"""Operators that turn a web crawl into training data for language models.

Inputs are documents with ``doc_id`` (an integer) and ``text``, or pages with ``page_id``, ``url`` and
``html``. All operators handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Rows with a null id cannot be referenced and are dropped.
* Rows are deduplicated by id. If duplicates differ, the row whose text sorts first is kept.
* Extra columns are ignored, regardless of name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
