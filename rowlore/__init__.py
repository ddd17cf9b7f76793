"""Keep a searchable vector index in sync with relational tables, and answer questions from it.

``plans`` contains end-to-end jobs, composed from ``sources`` (reading and writing),
``operators`` (DataFrame transformations), ``streaming``, ``functions`` and ``models``.
"""

__version__ = "0.2.0"
