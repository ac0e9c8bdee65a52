"""Visitor analytics: browsing behavior, conversion and retention."""
