"""DataFrame operators: extraction, discovery, resolution, aggregates, validation, evolution."""
