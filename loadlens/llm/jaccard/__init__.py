"""Exact Jaccard similarity join on word shingles using a token-group matrix. See `join`."""
