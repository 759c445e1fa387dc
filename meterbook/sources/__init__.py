"""Data access for the upstream source, landed files, lookups, warehouse tables and databases."""
