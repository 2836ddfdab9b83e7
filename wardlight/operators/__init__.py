"""DataFrame transformations and fitting steps. They take DataFrames and are independent of storage paths."""
