"""Tables for the market dashboard, all built from valid sales only."""
