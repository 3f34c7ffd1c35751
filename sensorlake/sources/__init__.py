"""Readers of recording staging tables, file listings and manifests."""
