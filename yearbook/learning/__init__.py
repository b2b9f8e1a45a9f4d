"""Models trained on the stored facts."""
