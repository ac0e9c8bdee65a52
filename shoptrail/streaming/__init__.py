"""Structured Streaming jobs. Each can resume after a stop or crash without double counting."""
