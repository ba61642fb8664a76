"""Detect and redact PII using strict regex patterns, supplemented by a semi-Markov CRF."""
