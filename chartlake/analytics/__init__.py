"""Reports on charts, videos, channels and comments, implemented as DataFrame transformations."""
