"""PII detection using regex patterns, plus a trained tagger for values they miss. See `scan`."""
