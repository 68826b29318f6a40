"""Readers and writers for policies, landing files, the token map, scratch storage and the destination."""
