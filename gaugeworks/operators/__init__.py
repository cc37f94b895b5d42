"""DataFrame transformations, from cleaning and reports to rainfall and storm analysis."""
