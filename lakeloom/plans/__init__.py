"""The retail pipeline, layer by layer: discovery, reuse summaries, consumption marts, checks."""
