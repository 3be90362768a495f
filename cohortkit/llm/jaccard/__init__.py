"""A similarity self-join on word n-grams, with Bayesian candidate pruning.

``join``, ``seating`` and ``cores`` define the Spark jobs; ``sketches``, ``pruning`` and ``tiles`` run on the executors.
"""
