"""DataFrame -> DataFrame operators of the question star schema and its analytics."""
