"""DataFrame -> DataFrame operators of the live view, producer and reports."""
