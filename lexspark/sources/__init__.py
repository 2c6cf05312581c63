"""Readers of the raw dictionary inputs."""
