"""Text corpus preparation for language model training: filtering, deduplication, search and token output.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, including duplicate rows and rows with a null or duplicate ``doc_id``;
- other columns are ignored regardless of name, and are preserved by functions that filter documents;
- empty input produces an empty result.
"""

from airledger.session import register_module_by_value

register_module_by_value(__name__)
