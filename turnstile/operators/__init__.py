"""DataFrame -> DataFrame operators of the demand and pricing system."""
