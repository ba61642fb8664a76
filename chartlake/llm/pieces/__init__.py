"""Encode and decode with SentencePiece models, compiled to weighted finite-state transducers."""
