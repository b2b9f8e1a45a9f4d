"""DataFrame transformations used to build load pipelines."""
