"""Risk screening, network analysis and models for stored transactions."""
