"""Job definitions that compose the operators into a pipeline for each site layout."""
