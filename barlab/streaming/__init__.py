"""Structured Streaming jobs that update tables incrementally as loads and price files arrive."""
