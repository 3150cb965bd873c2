"""Claim-risk scoring with Spark ML: label indexing, feature vectors, PCA,
tuned logistic regression, curve areas and score bands."""
