"""DataFrame operators: flattening, version selection, alliances, ratings, reports."""
