"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations:

- filtering: ``language``, ``quality``, ``url_filter``
- deduplication: ``boilerplate``, ``near_duplicates``
- layout: ``bpe``, ``packing``, ``sharding``
- vector search: ``bit_search``, ``segment_search``

``jobs`` applies them to the tables in a data directory. Operators that add columns overwrite existing
columns of the same name and pass all others through.
"""
