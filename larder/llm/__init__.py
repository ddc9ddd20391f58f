"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Each operator is a DataFrame transformation in its own module; ``queries`` runs them over a data directory.
Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns are passed through, unless
an operator overwrites them with an output column of the same name.
"""
