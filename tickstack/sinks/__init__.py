"""Writers for result tables and the bar topic."""
