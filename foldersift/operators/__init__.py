"""Domain-independent DataFrame operators for ordering, graph algorithms and set overlap."""
