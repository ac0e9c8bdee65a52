"""Sketches and samples that approximate queries whose exact result requires a full shuffle."""
