"""Prepare text corpora for training language models.

The operators deduplicate, filter, scan, format and tokenise DataFrames of documents; ``jobs``
applies each of them to the tables in a data directory. The rest of the library does not depend on this
subpackage.
"""
