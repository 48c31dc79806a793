"""Shared storage utilities for managing intermediate tables and publishing outputs."""
