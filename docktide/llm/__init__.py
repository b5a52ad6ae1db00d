"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and archives.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise, null text is treated as empty,
each row is evaluated on its own text (even if its id is null or duplicated), other columns are ignored regardless of
their names, and empty input produces empty output. The rest of the library does not depend on this package.
"""
