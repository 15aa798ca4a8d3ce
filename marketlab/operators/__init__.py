"""DataFrame -> DataFrame operators; each keeps its work distributed."""
