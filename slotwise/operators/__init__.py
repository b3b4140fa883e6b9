"""DataFrame -> DataFrame operators of the settlement domain."""
