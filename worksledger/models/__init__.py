"""Contract delay models, trained with MLlib and evaluated on held-out contracts."""
