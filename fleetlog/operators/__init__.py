"""DataFrame-to-DataFrame transformations.

Operators never modify stored tables. Those that reuse an intermediate result compute it eagerly
and materialize it in scratch space.
"""
