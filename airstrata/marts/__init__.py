"""Gold marts built from stored or computed silver data, aggregated before joining stations."""
