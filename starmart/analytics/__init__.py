"""Player, team and game reports, computed from DataFrames that follow the warehouse schema."""
