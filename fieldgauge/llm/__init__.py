"""LLM training data preparation: filtering, deduplication, tokenisation and archives."""
