"""Shared join paths through the rental schema, so that all jobs join tables consistently.

Unless documented otherwise, all joins are inner joins on id columns of the same name, so rows with
a null or unmatched key are dropped. No broadcast hints are used. Spark broadcasts a side if its
measured size is small enough, and otherwise shuffles and splits skewed partitions.
"""
