"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

``identifier`` defines the Spark jobs; ``features`` and ``regression`` contain the code their tasks run.
"""
