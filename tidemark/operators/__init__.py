"""DataFrame-to-DataFrame operators. Stateless ones serve batch and streaming unchanged."""
