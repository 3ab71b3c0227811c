"""Graph analysis of providers with shared patients: edges, rings, communities, risk propagation."""
