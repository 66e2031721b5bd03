"""Jobs that publish to a warehouse. Each one is safe to rerun and to restart."""
