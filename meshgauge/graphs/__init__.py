"""Graph analyses that traverse links over any number of hops."""
