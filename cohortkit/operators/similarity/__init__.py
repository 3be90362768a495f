"""Top-k document search by cosine similarity (the dot product of unit vectors).

``exact`` joins documents on all shared terms, which works well when one side is small. ``pruned``
is used when both sides are large and prunes candidates with score bounds. Rankings compare similarities
at nine decimal places and break ties by lowest id, so summation order does not affect the ranking.
"""
