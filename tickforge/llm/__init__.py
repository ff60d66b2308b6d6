"""Training-data operators: filtering, deduplication, scoring, mixing and archiving of text corpora."""
