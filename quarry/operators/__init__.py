"""DataFrame-to-DataFrame operators: aggregates, similarity, graphs, models, splits."""
