"""DataFrame operators over the hospital tables."""
