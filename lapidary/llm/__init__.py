"""Operators that prepare text for training language models, over any DataFrame with a text column."""
