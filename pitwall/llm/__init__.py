"""Training-data operators: filtering, deduplication, mixing, formatting and sharding of text corpora."""
