"""Operators that prepare web text for language-model training."""
