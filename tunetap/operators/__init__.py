"""DataFrame-to-DataFrame steps of the engine."""
