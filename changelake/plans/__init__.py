"""End-to-end batch jobs of the lake."""
