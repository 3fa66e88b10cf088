"""Encoding and decoding with SentencePiece BPE models. See `coding`."""
