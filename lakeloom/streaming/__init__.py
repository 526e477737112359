"""Structured Streaming jobs that keep warehouse tables current as landed files arrive."""
