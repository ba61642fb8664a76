"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance (one minus the similarity) is a metric, so this is a metric-space similarity join:

- `shingles` converts texts to shingle sets.
- `seeding` builds the initial regions, each around its own pivot.
- `voronoi` partitions a region by pivot, with overlap at the boundaries, and joins it recursively.
- `regions` runs that recursion on the cluster until each region fits in a task.
- `join` finds similar pairs, groups them into connected components and drops near duplicates.
"""
