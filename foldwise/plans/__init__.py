"""End-to-end jobs. Each composes operators and writes its results to a workspace."""
