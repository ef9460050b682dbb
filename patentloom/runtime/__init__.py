"""Cluster runtime utilities: file system access, shared scratch space and concurrent actions."""
