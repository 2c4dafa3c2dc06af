"""Preparing text and vectors for model training: deduplication, classification, mixing,
sharding, tokenisation, archives and nearest neighbours, each as a Spark job."""
