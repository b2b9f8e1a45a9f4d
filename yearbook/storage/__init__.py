"""Storage for results: scratch space, warehouse tables and relational databases."""
