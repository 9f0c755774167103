"""DataFrame-to-DataFrame building blocks, usable with ``df.transform``."""
