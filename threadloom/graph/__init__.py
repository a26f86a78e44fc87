"""Algorithms for the comment reply graph and the author network derived from it."""
