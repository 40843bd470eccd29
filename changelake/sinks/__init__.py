"""Lake writers."""
