"""DataFrame-to-DataFrame transforms; the stateless ones serve batch and streaming alike."""
