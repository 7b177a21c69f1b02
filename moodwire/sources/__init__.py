"""Readers, writers and network transports."""
