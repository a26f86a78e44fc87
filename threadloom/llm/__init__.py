"""Text preprocessing for LLM training: filtering, deduplication, redaction and encoding.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, and ignore or pass
through any other columns. Nothing else in the library depends on this package.
"""

from threadloom.runtime import register_module_by_value

register_module_by_value(__name__)
