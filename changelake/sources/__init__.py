"""Readers for the lake's raw inputs."""
