"""Jobs that run the operators against stored tables."""
