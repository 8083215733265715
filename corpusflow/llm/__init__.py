"""Operators and jobs that prepare document collections for language-model training."""
