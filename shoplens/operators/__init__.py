"""DataFrame operators of the warehouse, the checks and the analyses."""
