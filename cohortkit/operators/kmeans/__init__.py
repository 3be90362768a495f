"""Euclidean k-means that is deterministic regardless of storage layout or partitioning.

MLlib's estimator depends on partitioning even with a seed, does not accept initial centres, rescans
the data for every k and needs dense centres to fit in one machine's memory. Here each iteration of Lloyd's
algorithm is one Spark aggregation shared by all values of k, and centres too large to broadcast stay
in a DataFrame. ``numeric`` clusters feature columns and ``sparse`` clusters text vectors.
"""
