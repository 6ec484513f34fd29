"""Models trained on the fleet's own events. Their outputs are predictions, not observed data."""
