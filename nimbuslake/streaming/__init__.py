"""Structured Streaming jobs: keeping silver current as bronze files arrive,
and stateful monitors over the arriving observations."""
