"""DataFrame transformations for analysing the ``submissions`` and ``comments`` tables."""
