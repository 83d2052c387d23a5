"""Load plans that define the warehouse tables to load, their sources and the load order."""
