"""DataFrame-to-DataFrame transformations. They write no output other than checkpoints."""
