"""Reports over the fact table."""
