"""Operators that prepare documents for training language models, and their queries."""
