"""DataFrame operators: projections and encryption policies."""
