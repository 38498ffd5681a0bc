"""Graph analyses of links, answers and tags.

Edges are rows with ``src`` and ``dst`` columns. Each iteration runs a few joins and aggregations
and materializes the result in the shared checkpoint directory; only counts and sums are collected
to the driver.
"""
