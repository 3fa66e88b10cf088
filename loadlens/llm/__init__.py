"""Text corpus preprocessing for language model training. Not imported by the rest of the library.

=================== =============================================================================
``language``        language identification using error-correcting output codes
``quality_ranker``  quality scores learned from preference pairs
``quality_rules``   a cascade of heuristic filters, cheapest rejections first
``extraction``      main content extraction from web pages
``jaccard``         exact similarity join on word shingles
``spot_signatures`` document fingerprints based on prose content
``pii``             PII detection and redaction
``secrets``         credential detection
``mixing``          sampling sources to target weights
``pieces``          SentencePiece encoding and decoding
``jobs``            jobs that apply these operators to a folder of tables
=================== =============================================================================

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""
