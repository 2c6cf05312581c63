"""Jobs: normalized tables, lookups, checks and exports as DataFrame plans."""
