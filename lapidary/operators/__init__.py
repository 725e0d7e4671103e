"""Generic relational, temporal and change-handling operators."""
